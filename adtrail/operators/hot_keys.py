"""Hot join keys: find them, and spread their rows over a grid of join cells.

A many-to-many join sends every row of a key to one task. When one visitor
owns a large share of all visits or leads (a crawler, a test account, a shared
device), that task holds the share and the pairs it makes. AQE's skew handling
splits only the streamed side of an outer join, so a key that is heavy on the
other side stays whole.

Here a key is *hot* when it has more than ``split_rows`` rows on either side. A
hot key with ``n`` times ``split_rows`` rows on the left and ``m`` times on the
right is joined in ``n x m`` cells: a left row goes to one cell row ``s1`` and is
copied to the ``m`` cell columns, a right row goes to one cell column ``s2`` and
is copied to the ``n`` cell rows. Each left-right pair meets in exactly one cell,
so the result is exact. The copies add at most ``2 x left x right / split_rows``
rows, less than the pairs themselves.

At most ``rows / split_rows`` keys can exceed the threshold. When those are more
than ``max_hot_keys``, the busiest ones are split, so the list that is broadcast
stays short and any other key has fewer than ``rows / max_hot_keys`` rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

# Rows of one side of one key that a single join cell takes before the key is split.
DEFAULT_SPLIT_ROWS = 1_000_000

# Longest hot-key list that is broadcast to every task (a few bytes per key).
DEFAULT_MAX_HOT_KEYS = 100_000


def hot_keys(left: DataFrame, right: DataFrame, key: str, right_time: str,
             split_rows: int = DEFAULT_SPLIT_ROWS,
             max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame | None:
    """Keys with more than ``split_rows`` rows on either side, with their grid size.

    Columns: ``key``, ``_n`` (cell rows, from the left count), ``_m`` (cell
    columns, from the right count) and ``_last`` (the latest ``right_time`` of
    the key, used to tell left rows that no right row can follow). Counting is a
    grouped count, combined on the map side before the shuffle. Returns None
    when no key is hot.
    """
    if split_rows < 1:
        raise ValueError("split_rows must be at least 1")
    time_type = right.schema[right_time].dataType
    # Both sides in one grouped count: a single shuffle of map-side partial counts.
    sides = left.select(key, F.lit(1).alias("_l"), F.lit(0).alias("_r"),
                        F.lit(None).cast(time_type).alias("_t")).unionByName(
        right.select(key, F.lit(0).alias("_l"), F.lit(1).alias("_r"),
                     F.col(right_time).alias("_t")))
    counts = sides.groupBy(key).agg(F.sum("_l").alias("_nl"), F.sum("_r").alias("_nr"),
                                    F.max("_t").alias("_last"))

    def cells(count: str) -> Column:
        return F.greatest(F.lit(1), F.ceil(F.col(count) / F.lit(split_rows))).cast("int")

    hot = counts.where((F.col("_nl") > split_rows) | (F.col("_nr") > split_rows))
    # At most max_hot_keys small rows reach the driver, the busiest keys first.
    rows = (hot.orderBy(F.greatest("_nl", "_nr").desc(), key).limit(max_hot_keys)
            .select(key, cells("_nl").alias("_n"), cells("_nr").alias("_m"), "_last").collect())
    if not rows:
        return None
    key_type = left.schema[key].dataType
    schema = StructType([StructField(key, key_type), StructField("_n", IntegerType()),
                         StructField("_m", IntegerType()), StructField("_last", time_type)])
    return left.sparkSession.createDataFrame(rows, schema)


def _row_salt(columns: Iterable[str], cells: Column) -> Column:
    """A cell index in [0, cells) from a hash of the row and its position.

    The position (``monotonically_increasing_id``) spreads identical copies of a
    row over the cells. It depends only on the input partition and the row's
    place in it, so a task recomputed after an executor loss assigns the same
    cells again, provided its input arrives in the same order. A file scan does;
    input that comes out of a shuffle should be put in a fixed order first
    (``sortWithinPartitions`` on all columns), or a retried task could move a row
    to another cell.
    """
    h = F.xxhash64(*[F.col(c) for c in columns], F.monotonically_increasing_id())
    return F.pmod(h, cells.cast(LongType())).cast("int")


def grid_left(df: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    """Tag the left side: one cell row per row, copied to each cell column of its key.

    Adds ``_n``, ``_m``, ``_last`` (null for keys that are not hot), ``_s1``, ``_s2``.
    The hot list is broadcast, so the left side is not shuffled to find its key.
    """
    columns = df.columns
    tagged = df.join(F.broadcast(hot), key, "left")
    n = F.coalesce(F.col("_n"), F.lit(1))
    m = F.coalesce(F.col("_m"), F.lit(1))
    return (tagged.withColumn("_s1", F.when(n > 1, _row_salt(columns, n)).otherwise(F.lit(0)))
            .withColumn("_s2", F.explode(F.sequence(F.lit(0), m - 1))))


def grid_right(df: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    """Tag the right side: one cell column per row, copied to each cell row of its key."""
    columns = df.columns
    tagged = df.join(F.broadcast(hot.select(key, "_n", "_m")), key, "left")
    n = F.coalesce(F.col("_n"), F.lit(1))
    m = F.coalesce(F.col("_m"), F.lit(1))
    return (tagged.withColumn("_s2", F.when(m > 1, _row_salt(columns, m)).otherwise(F.lit(0)))
            .withColumn("_s1", F.explode(F.sequence(F.lit(0), n - 1)))
            .drop("_n", "_m"))


def join_one_per_key(rows: DataFrame, ones: DataFrame, key: str, one_key: str, condition: Column | None = None,
                     how: str = "inner", split_rows: int = DEFAULT_SPLIT_ROWS,
                     max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """Join ``rows`` with ``ones``, which has at most one row per key, on the keys and any ``condition``.

    A key with more than ``split_rows`` rows is joined in several cells: its rows are dealt
    to them by a hash of their columns, and its single row of ``ones`` is copied to each. The
    busiest ``max_hot_keys`` keys are found by a grouped count and broadcast within the same job.
    """
    busy = (rows.groupBy(key).count().where(F.col("count") > split_rows)
            .orderBy(F.desc("count"), key).limit(max_hot_keys)
            .select(F.col(key).alias("_busy"), F.ceil(F.col("count") / F.lit(split_rows)).cast("int").alias("_cells")))
    cells = F.coalesce("_cells", F.lit(1))
    dealt = (rows.join(F.broadcast(busy), F.col(key) == F.col("_busy"), "left")
             .select(*rows.columns, F.pmod(F.xxhash64(*rows.columns), cells).cast("int").alias("_cell")))
    copied = (ones.join(F.broadcast(busy), F.col(one_key) == F.col("_busy"), "left")
              .select(*ones.columns, F.explode(F.sequence(F.lit(0), cells - 1)).alias("_copy")))
    meets = (F.col(key) == F.col(one_key)) & (F.col("_cell") == F.col("_copy"))
    return dealt.join(copied, meets if condition is None else meets & condition, how).drop("_cell", "_copy")


def rows_of_keys(rows: DataFrame, keys: DataFrame, key: str, cells: int = 16) -> DataFrame:
    """The rows whose ``key`` is among ``keys``, a much shorter list; each key's rows are dealt to ``cells`` tasks."""
    dealt = keys.select(key).distinct().withColumn("_cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
    cell = F.pmod(F.xxhash64(*rows.columns), F.lit(cells)).cast("int")
    return rows.withColumn("_cell", cell).join(dealt, [key, "_cell"], "left_semi").select(*rows.columns)
