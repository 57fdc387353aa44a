"""Clicks of automated visitors and what they cost, to reclaim it from the ad networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.config import DEFAULT_RULES, Rules
from adtrail.functions.calendar import instant_micros
from adtrail.functions.measures import exact_ratio
from adtrail.operators.hot_keys import rows_of_keys
from adtrail.operators.stored import rows_sharing_keys, stored
from adtrail.operators.touch import UTM, paid_visits
from adtrail.plans.journeys import dated_visits

HOUR = 3_600_000_000


def automated_visitors(visits: DataFrame, most_visits: int = 100, span_hours: int = 24) -> DataFrame:
    """Visitors with more than ``most_visits`` of the distinct dated ``visits`` within a span shorter than ``span_hours``.

    Time is cut into pieces as long as the span. Each holds its own visits and those of the next
    piece, so that every burst lies whole in one of them and no visitor is gathered in one task.
    """
    many = visits.groupBy("visitor_id").count().where(F.col("count") > most_visits)
    span = span_hours * HOUR
    own = F.floor(F.col("at") / F.lit(span))
    pieces = (rows_of_keys(visits, many, "visitor_id").select("visitor_id", instant_micros("visit_date").alias("at"))
              .withColumn("own", own).withColumn("piece", F.explode(F.array(F.col("own"), F.col("own") - 1))))
    later = F.lead("at", most_visits).over(Window.partitionBy("visitor_id", "piece").orderBy("at"))
    return pieces.withColumn("later", later).where((F.col("piece") == F.col("own")) & (F.col("later") - F.col("at") < span)).select("visitor_id").distinct()


def automated_clicks(sessions: DataFrame, most_visits: int = 100, span_hours: int = 24, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The paid visits of automated visitors, repeats once."""
    visits = dated_visits(sessions)
    # Repeats only add to a visitor's count, so all others are left out before repeats are looked for.
    busy = visits.groupBy("visitor_id").count().where(F.col("count") > most_visits)
    visits = stored(rows_sharing_keys(visits, busy, "visitor_id").distinct())
    return rows_of_keys(paid_visits(visits, rules.paid_mediums), automated_visitors(visits, most_visits, span_hours), "visitor_id")


def invalid_click_refunds(sessions: DataFrame, evidence: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per visit day and UTM triple: the part of its spend that went to the clicks of ``evidence``, from ``automated_clicks``."""
    keys = ["visit_day", *UTM]

    def counted(clicks: DataFrame, name: str) -> DataFrame:
        return clicks.groupBy(F.to_date("visit_date").alias("visit_day"), *UTM).agg(F.count(F.lit(1)).alias(name))

    clicks = counted(paid_visits(dated_visits(sessions).distinct(), rules.paid_mediums), "clicks")
    cost = (vk_ads.unionByName(ya_ads).groupBy(F.col("campaign_date").alias("visit_day"), *UTM)
            .agg(F.sum("daily_spent").alias("cost")).where("cost > 0"))
    refund = exact_ratio(F.col("cost").cast("decimal(19,0)") * F.col("automated_clicks").cast("decimal(18,0)"), "clicks")
    return (counted(evidence, "automated_clicks").join(clicks, keys).join(cost, keys)
            .select(*keys, "clicks", "automated_clicks", "cost", refund.alias("refund")))
