"""Scores, vector search, packing and the pipeline against plain versions. All texts are made up."""

from __future__ import annotations

import collections
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from adtrail.llm.language_model import score_texts, weight_rows
from adtrail.llm.packing import WordTokenizer, best_fit, default_tokenizer, packed_sequences
from adtrail.llm.vector_search import nearest_vectors


def test_base_scores_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr("adtrail.llm.language_model.FREQUENT_TOKENS", 3)  # the others are joined
    rng = random.Random(3)
    texts = [None, "", *(" ".join(rng.choices(["The", "cat,", "cat", "sat", "on", "übermorgen"], k=k)) for k in range(1, 30))]
    train = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    asked = [*texts, "an unknown CAT", "cat cat", "cat cat"]
    rows = score_texts(spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(asked)], "doc_id long, text string, score double"), train).collect()
    counts = collections.Counter(w for t in texts for w in [*(t or "").lower().split(), None])
    total, different = sum(counts.values()), len(counts)
    for row in rows:
        tokens = [*(asked[row.doc_id] or "").lower().split(), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (different + 1))) for t in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_model_beats_single_tokens_on_held_out_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = score_texts(docs.where("doc_id % 10 = 0"), docs.where("doc_id % 10 != 0")).collect()
    assert sum(r.score for r in rows) > 0.99 * sum(r.base_score for r in rows)
    assert score_texts(docs.limit(3), docs.limit(0)).count() == 3


def test_words_with_one_ending_depend_on_the_word_before(spark):
    train = spark.createDataFrame([(i, "one cat two bat") for i in range(4000)], "doc_id long, text string")
    asked = ["one cat", "one bat", "two bat", "two cat"]
    rows = score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), train).collect()
    gain = {asked[r.doc_id]: r.score - r.base_score for r in rows}
    assert gain["one cat"] > gain["one bat"] + 0.05 and gain["two bat"] > gain["two cat"] + 0.05


def test_weight_rows_grow_with_the_corpus():
    assert weight_rows(0) < weight_rows(50_000_000) < weight_rows(200_000_000)


def test_nearest_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, (900, 1)))}
    vectors |= {i: vectors[40] for i in range(900, 960)}  # copies, more than an answer has
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [None] * 12), (1003, [math.nan] * 12), (1004, [1.0]), (None, vectors[1])]
    rows = spark.createDataFrame([*vectors.items(), *odd, (7, vectors[7])], "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in nearest_vectors(rows, rows.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    ids, matrix, hits = np.array(list(vectors)), np.array(list(vectors.values())), 0
    assert set(found) == {i for i in vectors if i % 20 == 0}
    for query, answer in found.items():
        scores = matrix @ vectors[query]
        best = [i for i in ids[np.lexsort((ids, -np.round(scores, 9)))] if i != query][:20]
        hits += len({v for _, v, _ in answer} & set(best))
        assert [k for k, _, _ in answer] == list(range(1, 21))
        assert all(s == pytest.approx(scores[v]) for _, v, s in answer)
    assert hits >= 0.95 * 20 * len(found)
    assert nearest_vectors(rows.limit(0), rows).count() == 0


def test_best_fit_uses_the_tightest_bin():
    bins, offsets = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


def test_packed_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer, rng = Tokenizer.from_file(default_tokenizer()), random.Random(1)
    texts = [None, "", "It's 42 naïve cafés…", "word " * 500] + [" ".join("".join(rng.choices("abcdeé'.", k=5)) for _ in range(rng.randrange(1, 60))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, "twice", "twice"])], "doc_id long, text string, offset long")
    # Few tokens and items at a time, so that sequences close in partitions, in merged groups and in the last one.
    rows = packed_sequences(docs, default_tokenizer(), 128, held_tokens=500, group_items=10).collect()
    assert packed_sequences(docs.limit(0), default_tokenizer()).count() == 0
    whole, places = collections.defaultdict(list), collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(whole[row.doc_id]) and row.length == len(row.ids)
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        whole[row.doc_id] += row.ids
        places[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        assert whole[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 128
    assert len(places) <= 1.1 * sum(r.length for r in rows) / 128 + 1


@pytest.mark.parametrize("other", [48, 16])
def test_partitions_of_unlike_lengths_fill_each_others_sequences(spark, other):
    # Texts of 80 tokens in some partitions; in others as many tokens as their sequences of 128 have room for.
    long, short = ["word " * 79] * 200, ["word " * (other - 1)] * (200 * 48 // other)
    docs = [spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(2) for texts in (long, short)]
    rows = packed_sequences(docs[0].unionByName(docs[1]), default_tokenizer(), 128, with_ids=False).collect()
    assert len(rows) == len(long) + len(short) and sum(r.length for r in rows) == 200 * 128
    assert len({r.sequence_id for r in rows}) == 200


def test_pipeline_stages_keep_the_documents_columns(spark):
    import corpus_pipeline

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (3, "12 34", "en", "s", 5)], docs.schema)
    sizes = [docs.count()]
    docs = docs.unionByName(docs.limit(3)).unionByName(odd)
    docs = docs.selectExpr("*", "1 as score", "2 as id", "3 as text_hash", "4 as row", "5 as component", "6 as lang_pred")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, tables))
        assert docs.columns == columns
        sizes.append(docs.count())
    assert docs.where("doc_id is not null").count() == docs.select("doc_id").distinct().count()
    assert sizes[0] * 0.7 < sizes[-1] <= sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_words_of_a_case_sensitive_tokenizer_keep_their_ids(tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"the": 2, "The": 3, "THE": 4, "?": 5}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    found = [ids.tolist() for _, ids, _ in WordTokenizer(str(tmp_path / "words.json")).encode(pa.array(["the The THE cat", "The"]), end_id=1)]
    assert found == [[2, 3, 4, 5, 1, 3, 1]]


def test_words_tokenized_together_have_the_ids_they_have_alone(monkeypatch):
    from adtrail.llm import packing

    tokenizer, calls = WordTokenizer(default_tokenizer()), []
    encode = tokenizer._tokenizer.encode_batch_fast

    class Counting:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return encode(texts, **options)

    monkeypatch.setattr(tokenizer, "_tokenizer", Counting())
    # Made-up words, some with the mark itself, a combining accent or a character that has no id of its own.
    plain = [f"it's{i}é," for i in range(600)]
    odd = [packing.MARK, f"a{packing.MARK}b", "\u0301a", "\u200b", "ΑΣ", "\x00", *plain[:300]]
    for words in (plain, odd, []):
        calls.clear()
        ids, sizes = tokenizer._ids_of(words)
        assert words is not plain or sum(calls) == 3  # texts of many words
        alone = [x.ids for x in encode(words, add_special_tokens=False)]
        assert sizes.tolist() == [len(x) for x in alone] and ids.tolist() == [t for x in alone for t in x]
