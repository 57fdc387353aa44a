"""Monitoring reports: unusual campaign spend, and how long leads take per pipeline status.

``campaign_budget_alerts`` flags campaign-days whose spend is more than a given
multiple of the campaign's median daily spend. Spend is first summed to one row
per campaign-day over both ad exports; the median is then a window over one
campaign's days, which are bounded by the calendar however many spend entries a
campaign has.

``lead_response_by_status`` shows, per CRM pipeline status, how many leads the
last paid click credits and how many whole days they took from that click.
Statuses where the days grow large are where open leads stall. Percentiles are
discrete (an observed day count) and kept as one counter per distinct day, so a
status with millions of leads stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.measures import discrete_percentile, exact_ratio
from adtrail.operators.spend import UTM

# Spend above this multiple of the campaign's median daily spend raises an alert.
DEFAULT_ALERT_MULTIPLE = 2


def campaign_budget_alerts(vk_ads: DataFrame, ya_ads: DataFrame,
                           multiple: int = DEFAULT_ALERT_MULTIPLE) -> DataFrame:
    """Campaign-days spending more than ``multiple`` times the campaign's median day.

    Columns: the UTM triple, ``campaign_date``, ``spent`` (both exports summed),
    ``median_spent`` (the median over the campaign's days with known spend; the
    mean of the two middle days for an even count) and ``spend_to_median``
    (spent over median, exact to 2 places, null for a zero median). Days and
    campaigns with no known spend never alert. Sorted by day, then the largest
    ratio first.
    """
    daily = (vk_ads.unionByName(ya_ads)
             .groupBy(*UTM, "campaign_date")
             .agg(F.sum("daily_spent").alias("spent")))
    campaign = Window.partitionBy(*UTM)
    with_median = daily.withColumn("median_spent", F.median("spent").over(campaign))
    # Twice the median is a whole number, so the ratio stays in integer arithmetic.
    twice_median = (F.col("median_spent") * 2).cast("decimal(38,0)")
    alerts = with_median.where(F.col("spent") > F.col("median_spent") * F.lit(multiple))
    return (alerts.select(*UTM, "campaign_date", "spent", "median_spent",
                          exact_ratio(F.col("spent") * 2, twice_median).alias("spend_to_median"))
            .orderBy(F.col("campaign_date").asc_nulls_last(),
                     F.col("spend_to_median").desc_nulls_last(), *UTM))


def lead_response_by_status(credited: DataFrame) -> DataFrame:
    """Per ``status_id`` of credited leads: leads and whole days from the credited click.

    ``credited`` holds one row per lead credited to a paid click, with ``days``
    (see ``adtrail.plans.attribution.credited_leads``). Columns: ``status_id``
    (null is a group), ``leads``, ``distinct_leads``, ``avg_days`` (exact to 2
    places), ``median_days`` and ``days_p90`` (discrete percentiles) and
    ``max_days``. Sorted by status.
    """
    return (credited.groupBy("status_id")
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count_distinct("lead_id").alias("distinct_leads"),
                 F.sum("days").alias("_sum_days"),
                 F.count("days").alias("_n_days"),
                 discrete_percentile("days", 0.5).alias("median_days"),
                 discrete_percentile("days", 0.9).alias("days_p90"),
                 F.max("days").alias("max_days"))
            .select("status_id", "leads", "distinct_leads",
                    exact_ratio("_sum_days", "_n_days").alias("avg_days"),
                    "median_days", "days_p90", "max_days")
            .orderBy(F.col("status_id").asc_nulls_last()))
