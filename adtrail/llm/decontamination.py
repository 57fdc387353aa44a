"""Benchmark passages in documents, found by a prefix-filtered join and verified exactly.

A window is a run of consecutive words of a benchmark item. A document that
contains a window contains all of its shingles (pairs of words), so it is enough
to look for the rarest one: its shingles are ordered by their count over all
documents, and for full containment the necessary prefix is a single shingle.
Where a document has that shingle, the shingle's place in the window gives the
only start that is possible; the window has to lie within the document, and its
words have to be equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.shared import KeyFilter, arrow_rows, list_array, stored
from adtrail.llm.words import ALPHANUMERIC, hashed_words, mix


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window_words: int = 13, min_percent: int = 5,
    hash_col: str | None = None,
) -> DataFrame:
    """How much of every document lies within windows of benchmark items.

    A word is a run of letters, digits and non-ASCII characters, without regard
    to the case of A-Z. An item with fewer words than a window is one window; one
    without words has none. Returns one row per row of ``docs``: the id,
    ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``n_items``,
    ``items_sha256`` (of the ids of those items, sorted as strings and joined by
    commas) and ``contaminated`` (words are hit, and at least ``min_percent`` of
    all). Null texts have no words. Items without an id hit words but are not
    listed. ``hash_col`` adds ``xxhash64`` of the text. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    windows = stored(
        benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
        .mapInArrow(_windows(window_words), "item string, words array<long>, shingles array<long>")
    )
    index = stored(_index(windows, _shingle_counts(docs, windows)))
    found = stored(docs.mapInArrow(_places(window_words, KeyFilter(index.select("key"))), f"id {docs.schema['id'].dataType.simpleString()}, text_hash long, n_words long, at long, key long, around array<long>"))
    matching = F.expr(f"filter(windows, w -> slice(around, {window_words} - w.place, size(w.words)) = w.words)")
    hits = (
        found.where("at is not null").join(index, "key")
        .select("id", "text_hash", "at", F.explode(matching).alias("w"))
        .select("id", "text_hash", "w.items", F.struct((F.col("at") - F.col("w.place")).alias("start"), (F.col("at") - F.col("w.place") + F.size("w.words")).alias("end")).alias("span"))
        .groupBy("id", "text_hash")
        .agg(F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "items", F.expr(
            "aggregate(spans, struct(0L as n, 0L as reach),"
            " (a, s) -> struct(a.n + greatest(0L, s.end - greatest(a.reach, s.start)) as n, greatest(a.reach, s.end) as reach), a -> a.n)"
        ).alias("n_hit"))
    )
    items, n_hit = F.coalesce("items", F.array().cast("array<string>")), F.coalesce("n_hit", F.lit(0))
    return (
        found.where("at is null")
        .join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & F.col("text_hash").eqNullSafe(F.col("hit_hash")), "left")
        .select(
            F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated"),
            *([F.col("text_hash").alias(hash_col)] if hash_col else []),
        )
    )


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Hash of every word with the next one; the last word of the array stands alone."""
    following = np.zeros(len(hashes), np.uint64)
    following[:-1] = hashes[1:]
    return mix(hashes * np.uint64(3) + following)


def _windows(window_words: int):
    """Windows with their words and shingles. A window of one word has the word itself as its shingle."""
    columns = {"item": pa.string(), "words": pa.list_(pa.int64()), "shingles": pa.list_(pa.int64())}

    def make(batch):
        for words in hashed_words(batch["text"], ALPHANUMERIC):
            counts = np.diff(words.first)
            runs = np.where(counts >= window_words, counts - window_words + 1, np.minimum(counts, 1))
            rows = np.repeat(np.arange(len(counts)), runs)
            at = words.first[:-1][rows] + np.arange(len(rows)) - np.repeat(np.cumsum(runs) - runs, runs)
            sizes = np.minimum(counts, window_words)[rows]
            all_words, pairs = words.hashes.view(np.int64), _pairs(words.hashes).view(np.int64)
            lone = mix(words.hashes).view(np.int64)
            yield {
                "item": batch["item"].take(pa.array(rows + words.start_row)),
                "words": [all_words[a : a + n] for a, n in zip(at, sizes, strict=True)],
                "shingles": [pairs[a : a + n - 1] if n > 1 else lone[a : a + 1] for a, n in zip(at, sizes, strict=True)],
            }

    return lambda batches: arrow_rows(batches, columns, make)


def _shingle_counts(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Over all documents, the count of every shingle that a window has."""
    wanted = windows.select(F.explode("shingles").alias("key")).distinct()
    chosen = KeyFilter(wanted)

    def make(batch):
        for words in hashed_words(batch["text"], ALPHANUMERIC):
            keys = np.concatenate([k[chosen.may_have(k)] for k in (_pairs(words.hashes), mix(words.hashes))])
            keys, counts = np.unique(keys.view(np.int64), return_counts=True)
            yield {"key": keys, "n": counts}

    columns = {"key": pa.int64(), "n": pa.int64()}
    return docs.select("text").mapInArrow(lambda batches: arrow_rows(batches, columns, make), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _index(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """For each shingle, the windows in which it is the rarest, with its place there."""
    windows = windows.groupBy("words", "shingles").agg(F.collect_set("item").alias("items"))
    return (
        windows.select("*", F.posexplode("shingles").alias("place", "key"))
        .join(counts, "key", "left")
        .groupBy("words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "place")).alias("rarest"), F.first("items").alias("items"))
        .groupBy("rarest.key")
        .agg(F.collect_list(F.struct("rarest.place", "words", "items")).alias("windows"))
    )


def _places(window_words: int, chosen: KeyFilter):
    """One row per document, and one for each place of a chosen shingle with the words around it."""

    def make(batch):
        ids, text_hashes = batch["id"], batch["text_hash"]
        for words in hashed_words(batch["text"], ALPHANUMERIC):
            n = len(words.first) - 1
            here = pa.array(np.arange(n) + words.start_row)
            yield {
                "id": ids.take(here), "text_hash": text_hashes.take(here), "n_words": np.diff(words.first),
                "at": pa.nulls(n), "key": pa.nulls(n), "around": pa.nulls(n),
            }
            rows, all_words = words.row_of_word(), np.concatenate([words.hashes, np.zeros(1, np.uint64)])
            for keys in (_pairs(words.hashes), mix(words.hashes)):
                at = np.flatnonzero(chosen.may_have(keys))
                around = at[:, None] + np.arange(1 - window_words, window_words)
                inside = (around >= words.first[rows[at]][:, None]) & (around < words.first[rows[at] + 1][:, None])
                around = np.where(inside, all_words[np.where(inside, around, -1)], np.uint64(0)).view(np.int64)
                where = pa.array(rows[at] + words.start_row)
                yield {
                    "id": ids.take(where), "text_hash": text_hashes.take(where), "n_words": np.diff(words.first)[rows[at]],
                    "at": at - words.first[rows[at]], "key": keys[at].view(np.int64),
                    "around": list_array(around.ravel(), np.arange(len(at) + 1) * (2 * window_words - 1)),
                }

    def places(batches):
        for batch in batches:
            columns = {"id": batch.schema.field("id").type, "text_hash": pa.int64(), "n_words": pa.int64(), "at": pa.int64(), "key": pa.int64(), "around": pa.list_(pa.int64())}
            yield from arrow_rows([batch], columns, make)

    return places


def documents_with_benchmark_text(spark: SparkSession, tables: str) -> DataFrame:
    """Overlap of all documents with all benchmark items, in windows of 13 words."""
    return benchmark_overlap(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
