"""Repair the labels of raw visits, so that misspelt paid clicks are not lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_visits(sessions: DataFrame) -> DataFrame:
    """One row per visitor, time and cleaned labels; ``hits`` counts the raw rows merged into it.

    Labels lose outer spaces and capitals, campaigns also a ``?`` and what follows
    it; a label left empty becomes null. Rows without a visitor or time are left out.
    """
    def label(text):
        return F.nullif(F.lower(F.trim(text)), F.lit(""))

    return (sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
            .groupBy("visitor_id", "visit_date", label(F.col("source")).alias("source"),
                     label(F.col("medium")).alias("medium"),
                     label(F.substring_index("campaign", "?", 1)).alias("campaign"))
            .agg(F.count(F.lit(1)).alias("hits")))


def unusable_visits(sessions: DataFrame) -> DataFrame:
    """The rows that ``clean_visits`` leaves out, unchanged, with the reason."""
    no_visitor, no_time = F.col("visitor_id").isNull(), F.col("visit_date").isNull()
    return sessions.where(no_visitor | no_time).withColumn(
        "reason", F.concat_ws(",", F.when(no_visitor, "no_visitor"), F.when(no_time, "no_time")))
