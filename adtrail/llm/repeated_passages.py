"""Repeated passages removed from documents, found as hashed runs of words.

Hashed are all runs of several sentences, and runs of a fixed number of words that
begin anywhere, since a passage can begin and end within a sentence of the text
around it. Of these, every few neighbouring ones choose the one with the lowest
hash: the choice is the same wherever the passage stands, and none is far from the
next. The first place of each run, by document id and position, stays; the words
that any later place covers are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.shared import KeyFilter, arrow_rows
from adtrail.llm.words import Words, hashed_words, run_hashes
from adtrail.operators.stored import free_name, stored

# Of so many neighbouring runs of ``long_words`` words, one is hashed at least.
NEIGHBOURS = 8
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def sentence_starts(words: Words) -> np.ndarray:
    """Index of the first word of every sentence. Sentences end with ``.``, ``!``, ``?``, a line or the text."""
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64)
    lines = np.concatenate([[0], np.cumsum(words.data == 0x0A)])
    begins = np.ones(n, bool)
    begins[1:] = _ENDS[words.data[words.ends[:-1] - 1]] | (lines[words.starts[1:]] > lines[words.ends[:-1]])
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    return np.flatnonzero(begins)


def _lowest_neighbours(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Index of the lowest hash, the first of equal ones, of every ``NEIGHBOURS`` consecutive hashes in one row."""
    if len(hashes) < NEIGHBOURS:
        return np.zeros(0, np.int64)
    lowest, size = np.arange(len(hashes)), 1
    while size < NEIGHBOURS:
        step = min(size, NEIGHBOURS - size)
        left, right = lowest[:-step], lowest[step:]
        lowest, size = np.where(hashes[right] < hashes[left], right, left), size + step
    return np.unique(lowest[rows[: len(lowest)] == rows[NEIGHBOURS - 1 :]])


def _spans(words: Words, min_sentences: int, min_words: int, long_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs to compare: hash, row, number of the first word in its text, and words in the run."""
    starts = sentence_starts(words)
    edges = np.append(starts, len(words.hashes))
    row_of_word = words.row_of_word()
    here = np.arange(len(starts))
    last = np.maximum(here + min_sentences, np.searchsorted(edges, starts + min_words))
    fits = last <= np.searchsorted(starts, words.first)[row_of_word[starts] + 1]
    sentences = starts[fits] << 32 | edges[last[fits]] - starts[fits]

    at = np.flatnonzero(np.arange(len(words.hashes)) + long_words <= words.first[row_of_word + 1])
    chosen = at[_lowest_neighbours(run_hashes(words, at, np.full(len(at), long_words)), row_of_word[at])]
    # Also both ends of every text, so that nothing of a whole copy is left.
    long_enough = np.diff(words.first) >= long_words
    chosen = np.concatenate([chosen, words.first[:-1][long_enough], words.first[1:][long_enough] - long_words])
    runs = np.unique(np.concatenate([sentences, chosen << 32 | long_words]))
    at, n = runs >> 32, runs & 0xFFFFFFFF
    rows = row_of_word[at]
    return run_hashes(words, at, n), rows, at - words.first[rows], n


def _span_rows(min_sentences: int, min_words: int, long_words: int, chosen: KeyFilter | None = None):
    """Runs as ``hash, id, at, n``; of those that may be ``chosen``, also the hash of the whole text."""
    columns = {"hash": pa.int64(), "id": pa.int64(), "at": pa.int32(), "n": pa.int32()} | ({"text_hash": pa.int64()} if chosen else {})

    def make(batch):
        for words in hashed_words(batch["text"]):
            hashes, rows, at, n = _spans(words, min_sentences, min_words, long_words)
            keep = chosen.may_have(hashes) if chosen else slice(None)
            here = pa.array(rows[keep] + words.start_row)
            found = {"hash": hashes[keep].view(np.int64), "id": batch["id"].take(here), "at": at[keep], "n": n[keep]}
            yield found | ({"text_hash": batch["text_hash"].take(here)} if chosen else {})

    return lambda batches: arrow_rows(batches, columns, make)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_sentences: int = 3, min_words: int = 20, long_words: int = 30
) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut from ``text_col``, and ``n_removed``, the sentences cut in whole or part.

    A passage is a run of at least ``min_sentences`` whole sentences and ``min_words`` words, or
    any ``long_words + 7`` words or more. Of one that begins or ends within a sentence, up to 7
    words can stay at that end.
    White space after a removed word goes with it; the rest of a text stays as it is.
    Null texts stay null. Rows without an id stay whole and are not searched. Rows with the
    same id and text count as one document. Different texts of one id are cut each by itself; a
    passage at the same place in them stays in both. An existing ``n_removed`` is replaced.
    """
    docs = docs.drop("n_removed")
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "hash long, id long, at int, n int"
    first = stored(
        texts.mapInArrow(_span_rows(min_sentences, min_words, long_words), schema)
        .groupBy("hash").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("places")).where("places > 1").select("hash", "first")
    )
    later = (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(_span_rows(min_sentences, min_words, long_words, KeyFilter(first.select("hash"))), schema + ", text_hash long")
        .join(first, "hash").where("struct(id, at) != first")
        .groupBy("id", "text_hash").agg(F.collect_set(F.expr("at * 4294967296L + n")).alias("removed"))
    )
    own_id, own_text, removed = (free_name(docs, name) for name in ("_id", "_text_hash", "_removed"))
    same = (F.col(id_col).cast("long") == F.col(own_id)) & (F.xxhash64(text_col) == F.col(own_text))
    return docs.join(later.toDF(own_id, own_text, removed), same, "left").drop(own_id, own_text).mapInArrow(
        _cutter(text_col, removed), docs.withColumn("n_removed", F.lit(0).cast("long")).schema
    )


def _cutter(text_col: str, removed_col: str):
    def cut(batches):
        for batch in batches:
            removed = batch[removed_col]
            texts, counts = [], []
            for words in hashed_words(batch[text_col]):
                rows = len(words.first) - 1
                spans = removed.slice(words.start_row, rows)
                codes = spans.flatten().to_numpy()
                begin = np.repeat(words.first[:-1], np.nan_to_num(spans.value_lengths().fill_null(0).to_numpy()).astype(np.int64)) + (codes >> 32)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + (codes & 0xFFFFFFFF), -1)
                covered = np.cumsum(change)[:-1] > 0
                # A word reaches to the next one, or to the end of its text.
                offsets = words.offsets
                own_row = words.row_of_word()
                begins = words.starts
                ends = np.minimum(np.append(begins[1:], len(words.data)), offsets[own_row + 1])
                change = np.zeros(len(words.data) + 1, np.int8)
                np.add.at(change, begins[covered], 1)
                np.add.at(change, ends[covered], -1)
                keep = np.cumsum(change[:-1], dtype=np.int8) == 0
                kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
                texts.append(pa.LargeStringArray.from_buffers(rows, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(words.data[keep]))))
                starts = sentence_starts(words)
                cut_sentences = np.unique(np.searchsorted(starts, np.flatnonzero(covered), "right") - 1)
                counts.append(np.bincount(own_row[starts[cut_sentences]], minlength=rows))
            column = pa.chunked_array(texts, pa.large_string()).combine_chunks().cast(pa.string())
            column = pc.if_else(batch[text_col].is_valid(), column, None)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {text_col: column, "n_removed": pa.array(np.concatenate(counts) if counts else [], pa.int64())}
            columns.pop(removed_col)
            yield pa.RecordBatch.from_pydict(columns)

    return cut


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the passages that an earlier document, or an earlier part of it, has."""
    return remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
