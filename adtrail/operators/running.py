"""Running totals and latest rows over a key's events in time order, without one task per busy key.

A window over the key alone would send all events of a busy key to one task. Here
events are summed within (key, day) partitions, and the totals of the earlier
days, one row per key and day, are added. Both parts read the events from a table written
once, so steps that follow each other do not repeat all those before them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.calendar import day_fraction
from adtrail.operators.stored import stored

# After so many half-lives a value adds less than a double can tell from nothing.
HALF_LIVES_KEPT = 128


def running_totals(events: DataFrame, key: str, time_col: str, values: Iterable[str],
                   backwards: bool = False) -> DataFrame:
    """``events`` with each of ``values`` replaced by its sum up to and including that instant.

    With ``backwards`` the sum runs from the key's latest event down to that
    instant. Null values count as 0. Key and time must not be null.
    """
    values = list(values)
    order = F.desc if backwards else F.asc
    dated = stored(events.withColumn("_day", F.to_date(time_col)).fillna(0, values))
    so_far = Window.partitionBy(key, "_day").orderBy(order(time_col))
    days_before = (Window.partitionBy(key).orderBy(order("_day"))
                   .rowsBetween(Window.unboundedPreceding, -1))
    per_day = dated.groupBy(key, "_day").agg(*[F.sum(v).alias(v) for v in values])
    before = per_day.select(key, "_day", *[
        F.coalesce(F.sum(v).over(days_before), F.lit(0)).alias(f"_{v}") for v in values])
    summed = dated.withColumns({v: F.sum(v).over(so_far) for v in values})
    return (summed.join(before, [key, "_day"])
            .withColumns({v: F.col(v) + F.col(f"_{v}") for v in values})
            .select(*events.columns))


def fading_totals(events: DataFrame, key: str, time_col: str, values: Iterable[str],
                  half_life_days: float, backwards: bool = False) -> DataFrame:
    """Like ``running_totals``, but a value halves with every ``half_life_days`` to the instant.

    Totals are relative to the instant itself, so they neither overflow nor vanish for
    any date. Events more than ``HALF_LIVES_KEPT`` half-lives away no longer count.
    """
    values = list(values)
    order, sign = (F.desc, -1) if backwards else (F.asc, 1)
    reach = round(HALF_LIVES_KEPT * half_life_days)

    def growth(days: Column) -> Column:
        return F.pow(F.lit(2.0), days * sign / half_life_days)

    dated = (stored(events.fillna(0, values)).withColumn("_day", F.datediff(F.to_date(time_col), F.lit("1970-01-01")))
             .withColumn("_grown", growth(day_fraction(time_col))))
    so_far = Window.partitionBy(key, "_day").orderBy(order(time_col))
    per_day = dated.groupBy(key, "_day").agg(*[F.sum(F.col(v) * F.col("_grown")).alias(v) for v in values])
    # Days are scaled from the start of their span of ``reach`` days. The days within reach lie in
    # two neighbouring spans, which are told apart by being even or odd.
    span = F.floor(F.col("_day") / reach)
    scale, odd = growth(F.col("_day") - span * reach), F.pmod(span, F.lit(2))
    within_reach = Window.partitionBy(key).orderBy(order("_day")).rangeBetween(-reach, -1)

    def total(value: str) -> Column:
        def of(parity: Column) -> Column:
            return F.coalesce(F.sum(F.when(parity, F.col(value) * scale)).over(within_reach), F.lit(0.0))
        even_days, odd_days = of(odd == 0), of(odd == 1)
        own, other = F.when(odd == 0, even_days).otherwise(odd_days), F.when(odd == 0, odd_days).otherwise(even_days)
        return (own + other * 2.0 ** (-reach / half_life_days)) / scale

    before = per_day.select(key, "_day", *[total(v).alias(f"_{v}") for v in values])
    summed = dated.withColumns({v: F.sum(F.col(v) * F.col("_grown")).over(so_far) for v in values})
    return (summed.join(before, [key, "_day"])
            .withColumns({v: (F.col(v) + F.col(f"_{v}")) / F.col("_grown") for v in values})
            .select(*events.columns))


def latest_before(probes: DataFrame, touches: DataFrame, key: str, probe_time: str,
                  touch_time: str, touch_as: str = "touch") -> DataFrame:
    """``probes`` with the key's latest row of ``touches`` at or before them, as a struct.

    The struct begins with ``touch_time``; among touches of one instant the largest by the
    other columns is taken. It is null where there is none. Keys and times must not be null.
    """
    others = [c for c in touches.columns if c not in (key, touch_time)]
    marks = touches.select(key, F.col(touch_time).alias("_t"), F.struct(touch_time, *others).alias(touch_as))
    asked = probes.select(key, F.col(probe_time).alias("_t"), F.struct(*probes.columns).alias("_probe"))
    rows = stored(asked.unionByName(marks, allowMissingColumns=True).withColumn("_day", F.to_date("_t")))
    so_far = Window.partitionBy(key, "_day").orderBy("_t")
    days_before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = rows.groupBy(key, "_day").agg(F.max(touch_as).alias("_last"))
    earlier = per_day.select(key, "_day", F.max("_last").over(days_before).alias("_earlier"))
    return (rows.withColumn(touch_as, F.max(touch_as).over(so_far)).where("_probe is not null")
            .join(earlier, [key, "_day"])
            .select("_probe.*", F.coalesce(touch_as, "_earlier").alias(touch_as)))
