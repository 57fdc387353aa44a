"""Spend pacing and weekly credited revenue.

``campaign_spend_pacing`` shows, per campaign and day, how much of the
campaign's spend over the period had been spent by that day, so campaigns that
burn their budget early stand out. It aggregates to one row per campaign-day
first; the running total is a window over one campaign's days.

``campaign_spend_share_by_week`` shows each campaign's share of a week's spend
over all campaigns, so budget moving between campaigns stands out. The week
totals have one row per month and week of month, a size set by the calendar,
so they are broadcast to the campaign rows instead of shuffling every campaign
into the handful of week partitions.

``attributed_revenue_by_week`` is the revenue side of the weekly funnel:
purchases credited by last paid click, per month, week of month and medium of
the credited visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.config import DEFAULT_RULES, Rules
from adtrail.functions.calendar import month_text, week_of_month
from adtrail.functions.measures import percent
from adtrail.operators.spend import UTM


def campaign_spend_pacing(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Per UTM triple and day: spend, spend to date and its share of the triple's total.

    Both exports count; null spend is skipped. ``share_to_date`` is 100 times
    spend to date over the triple's total, exact to 2 places, null when the
    total is null or 0.
    """
    daily = (vk_ads.unionByName(ya_ads)
             .groupBy(*UTM, "campaign_date")
             .agg(F.sum("daily_spent").alias("spent")))
    to_date = (Window.partitionBy(*UTM).orderBy("campaign_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(*UTM)
    paced = daily.select(*UTM, "campaign_date", "spent",
                         F.sum("spent").over(to_date).alias("spent_to_date"),
                         F.sum("spent").over(whole).alias("_total"))
    return paced.select(*UTM, "campaign_date", "spent", "spent_to_date",
                        percent(F.col("spent_to_date"), F.col("_total")).alias("share_to_date"))


def campaign_spend_share_by_week(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Per month, week of month and UTM triple: spend, the week's spend and the share.

    Both exports count; null spend is skipped. ``share`` is 100 times the
    campaign's spend over the week's spend, exact to 2 places, null when either
    is null or the week's spend is 0. Sorted by month and week, largest share first.
    """
    week = [month_text("campaign_date").alias("month"),
            week_of_month("campaign_date").alias("number_of_week")]
    spend = vk_ads.unionByName(ya_ads)
    weekly = spend.groupBy(*week, *UTM).agg(F.sum("daily_spent").alias("spent"))
    # Straight from the spend rows: each task combines its rows to a few weeks.
    totals = spend.groupBy(*week).agg(F.sum("daily_spent").alias("week_spent"))
    shared = weekly.join(F.broadcast(totals), ["month", "number_of_week"], "left")
    return (shared.select("month", "number_of_week", *UTM, "spent", "week_spent",
                          percent(F.col("spent"), F.col("week_spent")).alias("share"))
            .orderBy(F.col("month").asc_nulls_last(), F.col("number_of_week").asc_nulls_last(),
                     F.col("share").desc_nulls_last(), *UTM))


def attributed_revenue_by_week(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Credited purchases and revenue per month, week of month and medium of the credited visit."""
    purchase = F.col("status_id") == rules.purchase_status
    return (mart.groupBy(month_text("visit_date").alias("month"),
                         week_of_month("visit_date").alias("number_of_week"),
                         "utm_medium")
            .agg(F.count(F.lit(1)).alias("visitors"),
                 F.count_if(purchase).alias("purchases"),
                 F.sum(F.when(purchase, F.col("amount"))).alias("revenue")))
