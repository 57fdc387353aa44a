"""Counts of texts against plain ones, and verdicts on documents that were not learned from. Small texts are made up."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from adtrail.llm.line_quality import Lines, content_lines, document_quality, judge_quality, learn_line_quality, train
from tests.conftest import data_dir

WORD = r"[^\x20\x09-\x0D]+"
NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_plain_ones(spark):
    texts = [None, "", " \n\t ", "one", "a b a b a b a b", "Same line\nsame line\nSame line\n\nSame line \n", "élan | über # 语言 * $5 <b>",
             "\n".join(["menu item"] * 40), "x y z " * 40_000, "\r\nno end\x0b\x0cof line", "w " * 60, *(f"line {i}\n" * (i % 4) for i in range(12))]
    docs = spark.createDataFrame([(i, t, "kept?", 7) for i, t in enumerate([*texts, *texts])], "doc_id int, text string, kept string, n_words int")
    found = judge_quality(docs, None).orderBy("doc_id").collect()
    assert [tuple(r[n] for n in NAMES) for r in found] == [plain_counts(t) for t in [*texts, *texts]]
    assert [r.kept for r in found] == [not r.base_failed for r in found]


def test_counts_of_whole_tables(spark):
    for folder in ("odd", "sf0.001"):
        texts = {tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()}
        found = {tuple(r[n] for n in ("doc_id", *NAMES)) for r in document_quality(spark, data_dir(folder)).collect()}
        assert found == {(doc, *plain_counts(text)) for doc, text in texts}


def test_the_best_labelling_equals_trying_all():
    rng = np.random.default_rng(2)
    lines = Lines(np.repeat(np.arange(6), [1, 2, 5, 1, 7, 3]), rng.normal(size=(19, 4)), np.ones(19))
    model = train(lines, rng.random(19) > 0.5, rounds=20)
    found, score = content_lines(model, lines), lines.features @ model.weights
    for text in range(6):
        own = np.flatnonzero(lines.row == text)
        best = max(product((0, 1), repeat=len(own)), key=lambda y: sum(score[own] * y) + sum(model.steps[a, b] for a, b in zip(y, y[1:], strict=False)))
        assert tuple(found[own]) == best


def test_verdicts_on_other_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    model = learn_line_quality(docs, labels.where("crc32(cast(doc_id as string)) % 4 != 2"))
    judged = judge_quality(docs, model).where("not base_failed").join(labels.where("crc32(cast(doc_id as string)) % 4 = 2"), "doc_id")
    right = {r.quality: r.right for r in judged.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")).alias("right")).collect()}
    assert right[1] > 0.98
    assert right[0] > 0.9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, 0), (3, None)], "doc_id long, quality int")
    assert learn_line_quality(docs, labels) is None
    assert judge_quality(docs.limit(0), None).count() == 0
