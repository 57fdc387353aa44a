"""Hierarchical best-fit packing of tokenized documents into fixed-length sequences.

Documents are cut only where they are longer than a sequence. Every partition
packs its own pieces best-fit, largest first, as it tokenizes them. Nearly full
sequences are final and stay where they are; the others are dissolved, and their
pieces are packed again in groups mixed from all partitions and merged until one is
left. If partitions differ so much in their texts' lengths that this takes clearly more
sequences than the tokens fill, all pieces are mixed.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.shared import arrow_rows, stored
from adtrail.llm.words import hashed_words

HELD_TOKENS = 4_000_000
GROUP_ITEMS = 25_000
MERGED_GROUPS = 8
NEARLY_FULL = 0.995
# With more sequences than this share above what all tokens fill, pieces of full sequences are mixed too.
SPARE_SEQUENCES = 0.01
CACHED_WORDS = 1_500_000
# Follows every word where many are tokenized as one text.
MARK = "\x01"


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that splits at white space and drops it.

    Each different word is tokenized once and then looked up by its hash.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        normalizer = self._tokenizer.normalizer
        self._ignores_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self._mark = self._tokenizer.encode(MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._known, self._first, self._size, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self._known) > CACHED_WORDS:
            self._forget()
        ids, size = self._ids_of(words)
        first = len(self._ids) + np.cumsum(size) - size
        self._ids = np.concatenate([self._ids, ids])
        order = np.argsort(hashes)
        at = np.searchsorted(self._known, hashes[order])
        self._known, self._first, self._size = (
            np.insert(old, at, new[order]) for old, new in ((self._known, hashes), (self._first, first), (self._size, size))
        )

    def _ids_of(self, words: list[str], together: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and how many each has.

        A text of many words takes the tokenizer about half the time of the same words alone. If
        a word has the mark's id too, or the mark has not one id, they are tokenized alone.
        """
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        groups = [words[at : at + together] for at in range(0, len(words), together)]
        # In small batches: what the tokenizer returns for a word takes far more memory than its ids.
        for at in range(0, len(groups), 16):
            some = groups[at : at + 16]
            texts = ["".join(f"{word} {MARK} " for word in group) for group in some]
            for group, found in zip(some, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                all_ids = np.array(found.ids, np.uint32)
                is_mark = all_ids == self._mark[0] if len(self._mark) == 1 else np.zeros(len(all_ids), bool)
                if np.count_nonzero(is_mark) == len(group):
                    ids.append(all_ids[~is_mark])
                    sizes.append(np.diff(np.flatnonzero(is_mark), prepend=-1) - 1)
                else:
                    alone = [x.ids for x in self._tokenizer.encode_batch_fast(group, add_special_tokens=False)]
                    ids += [np.array(x, np.uint32) for x in alone]
                    sizes.append(np.fromiter(map(len, alone), np.int64, len(alone)))
        return np.concatenate(ids), np.concatenate(sizes)

    def _missing(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self._known):
            return np.ones(len(hashes), bool)
        return self._known[np.minimum(np.searchsorted(self._known, hashes), len(self._known) - 1)] != hashes

    def encode(self, texts: pa.Array, end_id: int):
        """For runs of consecutive rows: the first row, all ids with ``end_id`` after each text, and the texts' offsets."""
        for words in hashed_words(texts, fold_case=self._ignores_case):
            hashes, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(self._known) > CACHED_WORDS:
                self._forget()
            new = self._missing(hashes)
            if new.any():
                data = words.data.tobytes()
                at = example[new]
                self._learn(hashes[new], [data[a:b].decode(errors="replace") for a, b in zip(words.starts[at], words.ends[at], strict=True)])
            entry = np.searchsorted(self._known, hashes)[which] if len(hashes) else which
            ends = words.first[1:]
            first = np.insert(self._first[entry], ends, len(self._ids))
            size = np.insert(self._size[entry], ends, 1)
            offsets = np.concatenate([[0], np.cumsum(size)])
            take = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], size)
            yield words.start_row, np.append(self._ids, np.uint32(end_id))[take], offsets[words.first + np.arange(len(words.first))]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _pieces(tokenizer_file: str, sequence_tokens: int, end_id: int, with_ids: bool):
    """Makes batches of pieces, of at most ``sequence_tokens`` ids each, from batches of texts."""

    def pieces(batches):
        for batch in batches:
            columns = {"id": batch.schema.field("id").type, "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
            columns |= {"ids": pa.list_(pa.int32())} if with_ids else {}

            def make(batch):
                for row, ids, offsets in _tokenizer(tokenizer_file).encode(batch["text"], end_id):
                    counts = -(-np.diff(offsets) // sequence_tokens)
                    rows = np.repeat(np.arange(len(counts)), counts)
                    piece = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                    first = offsets[rows] + piece * sequence_tokens
                    last = np.minimum(first + sequence_tokens, offsets[rows + 1])
                    data = memoryview(ids.astype("<u4")).cast("B")
                    out = {
                        "id": batch["id"].take(pa.array(rows + row)), "piece": piece, "start": piece * sequence_tokens, "length": last - first,
                        "ids_crc32": np.fromiter((zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(first, last, strict=True)), np.int64, len(rows)),
                    }
                    yield out | ({"ids": pa.ListArray.from_arrays(pa.array(np.append(first, offsets[-1]), pa.int32()), pa.array(ids.view(np.int32)))} if with_ids else {})

            yield from arrow_rows([batch], columns, make)

    return pieces


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: largest first, each into the bin with the least room that is enough."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n = 0  # rooms: bit r is set if a bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n = capacity, n, n + 1
        bins[item], offsets[item] = chosen, capacity - room
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets


def _placed(batches, capacity: int, held_tokens: int):
    """The pieces of one partition with their places in sequences, packed whenever ``held_tokens`` are waiting."""
    waiting, tokens, used, items = [], 0, 0, 0

    def places():
        sizes = np.concatenate([batch["length"].to_numpy() for batch in waiting])
        bins, offsets = best_fit(sizes, capacity)
        is_open = np.bincount(bins, sizes) < NEARLY_FULL * capacity
        first = 0
        for batch in waiting:
            here = slice(first, first + batch.num_rows)
            first = here.stop
            columns = {"item": items + np.arange(here.start, here.stop), "sequence_id": used + bins[here], "offset": offsets[here], "is_open": is_open[bins[here]]}
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns.values())], names=[*batch.schema.names, *columns])
        return used + len(is_open), items + len(sizes)

    for batch in batches:
        waiting.append(batch)
        tokens += int(batch["length"].to_numpy().sum())
        if tokens >= held_tokens:
            used, items = yield from places()
            waiting, tokens = [], 0
    if waiting:
        yield from places()


def pack_in_groups(items: DataFrame, sequence_tokens: int, group_items: int = GROUP_ITEMS) -> DataFrame:
    """Packs ``items`` (``item``, ``length``) in rounds; returns ``item, sequence_id, offset``.

    Lengths are from 1 to ``sequence_tokens``. Every round dissolves the sequences still
    open. A merged group goes on with about ``group_items`` items, those of the emptiest
    sequences, so that no task outgrows its memory; fuller ones are final then.
    """
    groups = max(1, -(-items.count() // group_items))
    order = F.xxhash64("item")
    rows = items.select(
        "item", "length", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.pmod(order, F.lit(groups)).cast("int").alias("group"), F.lit(True).alias("is_open"), order.alias("order"),
    )
    done, turn = [], 1
    while True:
        rows = stored(rows.groupBy("group").applyInPandas(_packer(turn, sequence_tokens, group_items), rows.schema))
        if groups == 1:
            done.append(rows)
            break
        done.append(rows.where("not is_open"))
        rows, groups, turn = rows.where("is_open").withColumn("group", F.floor(F.col("group") / MERGED_GROUPS).cast("int")), -(-groups // MERGED_GROUPS), turn + 1
    packed = done[0]
    for more in done[1:]:
        packed = packed.unionByName(more)
    return packed.select("item", "sequence_id", "offset")


def _packer(turn: int, capacity: int, group_items: int):
    def packer(rows: pd.DataFrame) -> pd.DataFrame:
        group = int(rows["group"].iloc[0])
        rows = rows.sort_values(["order", "item"])
        sizes = rows["length"].to_numpy()
        bins, offsets = best_fit(sizes, capacity)
        fill, items = np.bincount(bins, sizes), np.bincount(bins)
        open_bins = fill < NEARLY_FULL * capacity
        emptiest_first = np.flatnonzero(open_bins)[np.argsort(fill[open_bins], kind="stable")]
        before = np.cumsum(items[emptiest_first]) - items[emptiest_first]
        open_bins[emptiest_first[before >= max(1, group_items // MERGED_GROUPS)]] = False
        # The turn is in the highest bits; sequences that partitions packed themselves have turn 0.
        return rows.assign(sequence_id=(turn << 56) + (group << 24) + bins, offset=offsets, is_open=open_bins[bins])

    return packer


def packed_sequences(
    docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
    with_ids: bool = True, held_tokens: int = HELD_TOKENS, group_items: int = GROUP_ITEMS,
) -> DataFrame:
    """Every text as pieces of at most ``sequence_tokens`` ids, each with its place in a sequence.

    All pieces of a text but the last have exactly that length. Pieces of a
    sequence (``sequence_id``) follow each other by ``offset`` without gaps.
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers;
    ``with_ids`` adds the ids themselves. A null or empty text is its end id
    alone; repeated rows are packed each. Other columns are not read. Only the
    pieces of sequences that are not nearly full are shuffled, unless partitions
    with texts of unlike lengths need each other's pieces to fill their sequences.
    """
    pieces = _pieces(tokenizer_file, sequence_tokens, end_id, with_ids)
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    local = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _placed(pieces(batches), sequence_tokens, held_tokens), f"{schema}, item long, sequence_id long, offset long, is_open boolean"
    )
    partition = F.spark_partition_id().cast("long") * (1 << 32)
    local = stored(local.withColumns({"sequence_id": partition + F.col("sequence_id"), "item": partition + F.col("item")}))
    moved = pack_in_groups(local.where("is_open").select("item", "length"), sequence_tokens, group_items)
    # Every sequence has one piece at offset 0.
    tokens, used = local.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count_if(F.expr("offset = 0 and not is_open"))).first()
    if used + moved.where("offset = 0").count() > (1 + SPARE_SEQUENCES) * tokens / sequence_tokens + 1:
        local = local.withColumn("is_open", F.lit(True))
        moved = pack_in_groups(local.select("item", "length"), sequence_tokens, group_items)
    packed = local.where("not is_open").drop("item", "is_open")
    moved = local.where("is_open").drop("sequence_id", "offset").join(moved, "item").select(packed.columns)
    return packed.unionByName(moved).withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document's pieces in sequences of 4096 tokens; id 1 ends each document."""
    return packed_sequences(spark.read.parquet(f"{tables}/documents.parquet"), default_tokenizer(), with_ids=False)
