"""The previous instant of a key: for each distinct (key, time), the key's latest earlier time.

A ``lag`` over a window partitioned by the key alone sends every row of a busy
key to one task. Here the instants are first made distinct (copies combine on
the map side), then answered in two exact parts, as the later-lead totals are:

* within a (key, day, bucket) window partition, the lag over that bucket's
  instants in time order;
* for the first instant of a bucket, the latest instant of the key's most
  recent earlier bucket: a lag over one row per (key, bucket), so a key's
  partition holds at most one row per bucket of its calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.later_leads import with_time_bucket

_BUCKET = ("_day", "_slot")


def previous_instant(points: DataFrame, key: str, time_col: str,
                     bucket_seconds: int = 3600) -> DataFrame:
    """One row per distinct non-null (``key``, ``time_col``) with ``previous``.

    ``previous`` is the key's latest time strictly before this one, null for the
    key's first instant. Rows with a null key or time are left out.
    """
    instants = with_time_bucket(
        points.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .select(key, time_col).distinct(), time_col, bucket_seconds)
    in_bucket = Window.partitionBy(key, *_BUCKET).orderBy(time_col)
    within = instants.withColumn("_prev_in", F.lag(time_col).over(in_bucket))
    bucket_last = instants.groupBy(key, *_BUCKET).agg(F.max(time_col).alias("_last"))
    earlier = Window.partitionBy(key).orderBy(*_BUCKET)
    before = bucket_last.select(key, *_BUCKET,
                                F.lag("_last").over(earlier).alias("_prev_bucket"))
    return (within.join(before, [key, *_BUCKET], "left")
            .select(key, time_col,
                    F.coalesce(F.col("_prev_in"), F.col("_prev_bucket")).alias("previous")))
