"""Near duplicates, repeated passages and benchmark passages against plain versions. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from adtrail.llm import near_duplicates as module
from adtrail.llm.decontamination import benchmark_overlap
from adtrail.llm.near_duplicates import near_duplicates
from adtrail.llm.repeated_passages import remove_repeated_passages
from adtrail.llm.shared import connected_components

DOCS = "doc_id long, text string, component long, _removed string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]


def varied_texts() -> list[str | None]:
    """Families of edited copies around the threshold, with empty, short, repeated and very long texts."""
    rng = random.Random(4)
    texts: list[str | None] = [None, "", " \n\t ", "One two", "one TWO", "three", "x " * 3000, " ".join(words(rng, 20_000))]
    for _ in range(6):
        base = words(rng, 120)
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = words(rng, 1)[0]
            texts.append(" ".join(copy))
    return texts


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.mark.parametrize("percent", [80, 85])
def test_components_equal_all_pairs(spark, percent):
    texts = dict(enumerate(varied_texts()))
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:  # smallest id over links, repeated until nothing can change
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = min(root[i], root[j])
    rows = near_duplicates(spark.createDataFrame([(i, t, 7, "x") for i, t in texts.items()], DOCS), min_percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_components_of_chains_stars_and_repeated_edges(spark):
    chain = [(n, n + 1) for n in range(100, 140)]
    random.Random(2).shuffle(chain)
    star, joined = [(300, n) for n in range(200, 230)], [(7, 9), (9, 7), (9, 9), (8, 9), (5, 5), (7, 9)]
    found = connected_components(spark.createDataFrame(chain + star + joined, "x long, y long")).collect()
    expected = {n: 100 for n in range(101, 141)} | {n: 200 for n in [*range(201, 230), 300]} | {8: 7, 9: 7}
    assert len(found) == len(expected)
    assert {row["node"]: row["component"] for row in found} == expected
    assert connected_components(spark.createDataFrame([], "x long, y long")).isEmpty()


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(2)
    base = words(rng, 60)
    rows = [(i, " ".join([*base[: 60 - i % 9], *words(rng, i % 3)]), 0, "") for i in range(90)]
    docs = spark.createDataFrame(rows, DOCS)
    expected = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    monkeypatch.setattr("adtrail.llm.near_duplicates.BLOCK_TEXTS", 8)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == expected


def test_rows_without_id_or_table_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", 0, ""), (None, "a b c d e f", 0, ""), (5, "a b c d e f", 0, "")], DOCS)
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect()) == [(0, 0, True), (0, 0, True), (5, 5, True)]
    empty = docs.limit(0)
    assert near_duplicates(empty).count() == remove_repeated_passages(empty).count() == 0


def test_passage_stays_at_its_first_place_only(spark):
    rng = random.Random(8)
    passage = ". ".join(" ".join(words(rng, 9)) for _ in range(7)) + "."
    own = [" ".join(words(rng, 30)) + ".\n" for _ in range(4)]
    rows = [(3, own[0] + passage + " " + own[1], 0, ""), (1, own[2] + passage, 0, ""), (2, own[3], 0, ""), (4, None, 0, ""), (None, passage, 0, ""), (6, "", 0, "")]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1].text == own[2] + passage
    assert own[0] in found[3].text and own[1] in found[3].text and found[3].n_removed >= 5
    assert len(set(passage.split()) & set(found[3].text.split())) < 10
    assert (found[2].text, found[4].text, found[None].text, found[6].text) == (own[3], None, passage, "")


@pytest.mark.parametrize("sentence", [13, 16, 40, None])
def test_passages_cut_at_any_word_are_found(spark, sentence):
    rng, rows, passages = random.Random(9), [], {}

    def prose(n):
        shift = rng.randrange(sentence or 1)
        return [w + "." * (sentence is not None and (i + shift) % sentence == 0) for i, w in enumerate("".join(rng.choices("abcdefghij", k=9)) for _ in range(n))]

    for i in range(300):
        passages[i] = prose(rng.randrange(51, 61))
        rows += [(k, " ".join([*prose(40), *passages[i], *prose(40)]), 0, "") for k in (i, 1000 + i)]
    found = {r.doc_id: r.text.split() for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    for i, passage in passages.items():
        assert len(found[i]) == len(passage) + 80
        # All of the later place but a few words at each end, and nothing of the text around it.
        assert len(set(found[1000 + i]) & set(passage)) <= 14
        assert len(set(found[1000 + i]) - set(passage)) == 80


def test_benchmark_windows_equal_a_plain_search(spark):
    rng = random.Random(6)
    items = [(1, " ".join(words(rng, 30))), (2, " ".join(words(rng, 13))), (10, "Short item"), (11, None), (12, "--"), (2, " ".join(words(rng, 14))), (None, "alone")]
    rows = [None, "", "a short ITEM here", " ".join(words(rng, 50)), items[0][1].upper(), items[1][1], "alone"]
    rows += [" ".join([*words(rng, 9), *items[0][1].split()[a : a + n], *words(rng, 200)]) for a, n in ((0, 13), (5, 12), (8, 20))]
    rows.append(" ".join([items[0][1], items[5][1], items[0][1]]))
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(rows)] + [(0, None, 0, "")], DOCS)
    def split(text):
        return re.findall(r"[a-z0-9]+", (text or "").lower())

    windows = {(tuple(w[k : k + 13]), i) for i, t in items if (w := split(t)) for k in range(max(1, len(w) - 12))}
    found = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        text, hit, ids = split(rows[row.doc_id]), set(), set()
        for window, item in windows:
            for k in range(len(text) - len(window) + 1):
                if tuple(text[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= {item} - {None}
        assert (row.n_words, row.n_hit, row.n_items) == (len(text), len(hit), len(ids))
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(text))


def test_repeated_rows_of_a_document_are_compared_once(spark, monkeypatch):
    """Thousands of copies of one row would otherwise fill a block that is meant for a bounded number of texts."""
    rng = random.Random(3)
    text = words(rng, 100)
    close = [*text[:50], "changed", *text[51:]]
    blocks = spark.sparkContext.accumulator(0)
    compare = module._forest

    def counted(min_percent):
        forest = compare(min_percent)

        def count(table):
            blocks.add(table.num_rows)
            return forest(table)

        return count

    monkeypatch.setattr(module, "_forest", counted)
    docs = spark.createDataFrame([(1, " ".join(text))] * 2000 + [(2, " ".join(close))], "doc_id long, text string")
    found = near_duplicates(docs, min_percent=80).groupBy("doc_id", "component_id").count().collect()
    assert {tuple(r) for r in found} == {(1, 1, 2000), (2, 1, 1)}
    assert blocks.value == 2


def test_a_cut_leaves_other_texts_of_the_id_and_other_documents_alone(spark):
    rng = random.Random(12)
    passage, before, other = words(rng, 80), words(rng, 50), words(rng, 200)
    docs = [(1, " ".join(passage)), (2, " ".join([*before, *passage])), (2, "a short text"), (3, " ".join(other))]
    found = [(r.doc_id, r.text.strip()) for r in remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).collect()]
    cut = next(text for doc, text in found if doc == 2 and text != docs[2][1]).split()
    assert cut[:50] == before
    assert len(cut) <= 50 + 7  # a few words at the start of a passage can stay
    assert {docs[0], docs[2], docs[3]} < set(found)
