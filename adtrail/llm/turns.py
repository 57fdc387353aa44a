"""Order of the turns of conversations, and checksums of ordered texts, without holding a conversation in memory."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Turn numbers that are sorted together; a long conversation is divided into as many sorts as it has such spans.
TURNS_SORTED_TOGETHER = 4096


def numbered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Columns ``conv_id, position, turn, role, text``: positions count from 1 within the conversation.

    Order is by turn (null first), then role, then text, so that rows of one
    turn have a fixed order and equal rows are neighbours. Null roles and texts become
    empty. Rows without a conversation id belong to no conversation and are left out.
    """
    turn = F.col(turn_col)
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"), turn.alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.floor(turn / TURNS_SORTED_TOGETHER), F.lit(-(2**62))).alias("span"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("conv_id", "span").count().select("conv_id", "span", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("conv_id", "span").orderBy("turn", "role", "text"))
    return rows.withColumn("place", place).join(before, ["conv_id", "span"]).select("conv_id", (F.col("before") + F.col("place")).alias("position"), "turn", "role", "text")


def joined_sha256(rows: DataFrame, keys: list[str], value: str, separator: str, as_: str) -> DataFrame:
    """SHA-256, in hexadecimal, of each key's values joined by ``separator``.

    Rows are taken as they come, so each key's have to follow one another in order
    within one partition. They are hashed one by one and never held together.
    """

    def hashed(batches):
        key, digest, types = None, None, None
        for batch in batches:
            done, types = [], [batch.schema.field(k).type for k in keys]
            for *found, text in zip(*(batch[k].to_pylist() for k in keys), batch[value].to_pylist(), strict=True):
                if digest is not None and found == key:
                    digest.update(separator.encode())
                else:
                    if digest is not None:
                        done.append((*key, digest.hexdigest()))
                    key, digest = found, hashlib.sha256()
                digest.update(str(text).encode())
            if done:
                yield record(done, types)
        if digest is not None:
            yield record([(*key, digest.hexdigest())], types)

    def record(done: list[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), [*types, pa.string()], strict=True)], names=[*keys, as_])

    schema = StructType([rows.schema[k] for k in keys]).add(as_, StringType())
    return rows.select(*keys, value).mapInArrow(hashed, schema)
