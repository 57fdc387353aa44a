"""Helpers that several corpus operators share: connected components, filters of hashed keys, Arrow rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two columns of comparable nodes. Returns ``node, component``
    for all nodes except each component's smallest one. Every pass first moves
    each edge from its smaller end to that end's smallest neighbour, then links the smaller
    neighbours of a node with the smallest of them, so the passes grow with the
    logarithm of the longest chain. Nothing but a row count reaches the driver.
    """
    a, b = edges.columns
    pairs = stored(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct())
    while not _all_at_smallest(pairs):
        lowest = pairs.groupBy("node").agg(F.min("near").alias("low")).withColumnRenamed("node", "via")
        moved = pairs.join(lowest, F.col("near") == F.col("via"), "left").select("node", F.coalesce("low", "near").alias("near"))
        lowest = moved.groupBy("node").agg(F.min("near").alias("low"))
        others = moved.join(lowest, "node").where("near != low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        pairs = stored(others.unionByName(lowest.withColumnRenamed("low", "near")).distinct())
    return pairs.withColumnRenamed("near", "component")


def _all_at_smallest(pairs: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which itself has none."""
    ends = pairs.select(F.col("node").alias("end"), F.lit(1).alias("upper"), F.lit(0).alias("lower")).unionByName(
        pairs.select(F.col("near").alias("end"), F.lit(0).alias("upper"), F.lit(1).alias("lower"))
    )
    ends = ends.groupBy("end").agg(F.sum("upper").alias("upper"), F.max("lower").alias("lower"))
    return ends.where("upper > 1 or upper = 1 and lower = 1").count() == 0


class KeyFilter:
    """A bit per hashed key: tells which rows can have one of the keys, and now and then lets another pass.

    Its size is fixed (2 MB for 24 bits), whatever the number of keys, so it
    can be sent to all tasks; with very many keys it only lets more rows pass.
    """

    def __init__(self, hashes: DataFrame, bits: int = 24) -> None:
        """``hashes`` has one column of 64-bit hashes."""
        self._shift = 64 - bits
        slot = F.shiftrightunsigned(F.col(hashes.columns[0]), self._shift)
        words = (
            hashes.select(slot.alias("slot"))
            .groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("mask"))
            .toArrow()
        )
        table = np.zeros(1 << (bits - 6), np.int64)
        table[words["word"].to_numpy()] = words["mask"].to_numpy()
        self._shared = hashes.sparkSession.sparkContext.broadcast(table)

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes.view(np.uint64) >> np.uint64(self._shift)).astype(np.int64)
        return (self._shared.value[slots >> 6] >> (slots & 63)) & 1 == 1


def arrow_rows(batches: Iterator[pa.RecordBatch], columns: dict[str, pa.DataType], make) -> Iterator[pa.RecordBatch]:
    """``make(batch)`` yields dicts of arrays; each becomes a batch with the given column types."""
    for batch in batches:
        for arrays in make(batch):
            yield pa.RecordBatch.from_arrays([pa.array(arrays[c], t) if not isinstance(arrays[c], pa.Array) else arrays[c].cast(t) for c, t in columns.items()], names=list(columns))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Consecutive slices of ``values`` as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
