"""A log of every change of a visitor's credited paid click and purchases, appended day by day.

Each append reads the visits and purchases of the days since the last logged one and the
latest log entry of each visitor, and writes only what changed. Earlier entries are never
touched, and days that the log has are skipped, so an append can be repeated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.config import DEFAULT_RULES, Rules
from adtrail.operators.touch import UTM, one_visit_per_instant
from adtrail.plans.revision import dated_paid_visits, distinct_purchases
from adtrail.sources.outputs import finished_runs, write_run

STATE = ("visit_date", *UTM, "purchases", "revenue")


def read_changes(spark: SparkSession, log: str) -> DataFrame | None:
    """All entries of the log in the folder ``log``; None if it has none yet."""
    runs = finished_runs(spark, log)
    return spark.read.parquet(*runs) if runs else None


def append_changes(spark: SparkSession, log: str, sessions: DataFrame, leads: DataFrame, through: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Log the changes of all days after the last logged one, up to ``through`` if given; returns the whole log."""
    logged = read_changes(spark, log)
    after = logged.agg(F.max("change_day")).first()[0] if logged is not None else None

    def new(events: DataFrame, time_col: str) -> DataFrame:
        day = F.to_date(time_col)
        events = events.where(day > F.lit(after)) if after else events
        return events.where(day <= F.lit(through)) if through else events

    visits, purchases = new(dated_paid_visits(sessions, rules), "visit_date"), new(distinct_purchases(leads, rules), "created_at")
    write_run(changed_states(visits, purchases, logged), log)
    return read_changes(spark, log)


def changed_states(visits: DataFrame, purchases: DataFrame, logged: DataFrame | None = None) -> DataFrame:
    """The entries that later days' ``visits`` and ``purchases`` add to those ``logged``.

    A day's purchases count from its last visit on. Days are then added up per visitor, one row a
    day, starting again with each day that has a visit.
    """
    last = F.max(F.struct("visit_date", *UTM)).alias("visit")
    by_day = one_visit_per_instant(visits).groupBy("visitor_id", F.to_date("visit_date").alias("change_day")).agg(last)
    bought = (purchases.select("visitor_id", F.to_date("created_at").alias("change_day"), "created_at", "amount")
              .join(by_day, ["visitor_id", "change_day"], "left").where("visit is null or created_at >= visit.visit_date")
              .groupBy("visitor_id", "change_day").agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue")))
    days = by_day.join(bought, ["visitor_id", "change_day"], "full").withColumn("is_new", F.lit(True))
    if logged is not None:
        latest = logged.groupBy("visitor_id").agg(F.max_by(F.struct("change_day", *STATE), "change_day").alias("s"))
        days = days.unionByName(latest.select(
            "visitor_id", "s.change_day", F.struct(*[f"s.{c}" for c in ("visit_date", *UTM)]).alias("visit"), "s.purchases", "s.revenue", F.lit(False).alias("is_new")))
    so_far = Window.partitionBy("visitor_id").orderBy("change_day")
    since_visit = Window.partitionBy("visitor_id", "n_visits").orderBy("change_day")
    states = days.withColumns({"n_visits": F.count("visit").over(so_far), "latest": F.max("visit").over(so_far)}).withColumns(
        {"purchases": F.coalesce(F.sum("purchases").over(since_visit), F.lit(0)), "revenue": F.sum("revenue").over(since_visit)})
    change = F.when((F.col("n_visits") == 1) & F.col("visit").isNotNull(), "new").otherwise("changed").alias("change")
    return states.where("is_new and latest is not null").select("change_day", "visitor_id", change, "latest.*", "purchases", "revenue")
