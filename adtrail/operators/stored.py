"""Intermediate tables written once, and key filters that spare rows a shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.session import checkpoint_root


def stored(frame: DataFrame) -> DataFrame:
    """The rows written once to the shared folder and read back, so that a lost executor never repeats the work before."""
    path = f"{checkpoint_root(frame.sparkSession)}/stored-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def split_by_keys(rows: DataFrame, key: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key``, a 64-bit hash, may be among ``hashes``, and those whose key surely is not.

    Only the first part needs a join with the keys, so the texts of the others are
    never shuffled. ``hashes`` has one column. Its keys become bits in a table of
    at most 262,144 rows, whatever their number, which is broadcast; with very
    many keys it only lets more rows into the first part.
    """
    word, mask = free_name(rows, "key_word"), free_name(rows, "key_mask")
    hashed = F.col(hashes.columns[0])
    table = stored(
        hashes.groupBy(F.shiftrightunsigned(hashed, 46).alias(word))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(hashed))).alias(mask))
    )
    marked = rows.join(F.broadcast(table), F.shiftrightunsigned(key, 46) == F.col(word), "left")
    found = F.coalesce(F.getbit(F.col(mask), _bit(key)) == 1, F.lit(False))
    return marked.where(found).select(rows.columns), marked.where(~found).select(rows.columns)


def _bit(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 40).bitwiseAND(63).cast("int")


def rows_sharing_keys(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``others`` too, and a few more: a cheap first step before an exact join."""
    return split_by_keys(rows, F.xxhash64(key), others.select(F.xxhash64(key)))[0]
