"""Traffic monitoring over raw visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.config import DEFAULT_RULES, Rules
from adtrail.functions.calendar import (day_text, month_label, week_of_month,
                                        weekday_label, whole_days_between)
from adtrail.functions.measures import discrete_percentile, exact_ratio
from adtrail.operators.previous import previous_instant


def daily_traffic_by_source(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visits, distinct visitors and campaigns per visit day, source and medium."""
    return (sessions.groupBy(F.to_date("visit_date").alias("visit_day"), "source", "medium")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("visitor_id").alias("visitors"),
                 F.count_distinct("campaign").alias("campaigns"))
            .withColumn("paid", F.coalesce(F.col("medium").isin(*rules.paid_mediums),
                                           F.lit(False))))


def approx_daily_channel_visitors(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Visits and HyperLogLog++ distinct visitors per visit day and medium.

    The sketch has a fixed size per group and merges map-side, so memory does
    not grow with the number of visitors; ``rsd`` is its relative standard error.
    """
    return (sessions.groupBy(day_text("visit_date").alias("visit_date"),
                             F.col("medium").alias("utm_medium"))
            .agg(F.approx_count_distinct("visitor_id", rsd).alias("visitors"),
                 F.count(F.lit(1)).alias("visits")))


def visit_calendar_labels(sessions: DataFrame) -> DataFrame:
    """Each visit with the dashboard's day, weekday, week-of-month and month labels."""
    return sessions.select(
        "visitor_id", "visit_date",
        day_text("visit_date").alias("visit_day"),
        weekday_label("visit_date").alias("day_of_week"),
        week_of_month("visit_date").alias("number_of_week"),
        month_label("visit_date").alias("month_name"))


def paid_visit_gap_days(sessions: DataFrame, rules: Rules = DEFAULT_RULES,
                        bucket_seconds: int = 3600) -> DataFrame:
    """Whole days between a visitor's consecutive paid visits, per medium of the later one.

    Paid visits are taken at distinct instants: repeated rows and visits at the
    same instant are one step, and the step from the previous instant counts
    once for each distinct medium at the later instant. A visitor's first paid
    visit has no gap. Columns: ``utm_medium``, ``gaps``, ``avg_days`` (exact to
    2 places), ``median_days`` and ``days_p90`` (discrete percentiles) and
    ``max_days``, sorted by medium. The gaps show how far back a paid click
    usually lies, which sizes an attribution look-back window.
    """
    points = (sessions.where(F.col("medium").isin(*rules.paid_mediums))
              .select("visitor_id", "visit_date", F.col("medium").alias("utm_medium"))
              .distinct())
    steps = previous_instant(points, "visitor_id", "visit_date", bucket_seconds)
    gaps = (points.join(steps.where(F.col("previous").isNotNull()),
                        ["visitor_id", "visit_date"])
            .withColumn("days", whole_days_between("previous", "visit_date")))
    return (gaps.groupBy("utm_medium")
            .agg(F.count(F.lit(1)).alias("gaps"),
                 F.sum("days").alias("_sum_days"),
                 discrete_percentile("days", 0.5).alias("median_days"),
                 discrete_percentile("days", 0.9).alias("days_p90"),
                 F.max("days").alias("max_days"))
            .select("utm_medium", "gaps", exact_ratio("_sum_days", "gaps").alias("avg_days"),
                    "median_days", "days_p90", "max_days")
            .orderBy(F.col("utm_medium").asc_nulls_last()))
