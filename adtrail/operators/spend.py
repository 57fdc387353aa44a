"""Ad spend: per-platform campaign-day totals, their union, and one total per key.

A campaign-day key (date and UTM triple) can repeat within an export, and about
one percent of yandex entries are booked under utm_source ``vk``, so the same
key can sit in both tables. Each function states how it treats that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPEND_KEY = ("campaign_date", "utm_source", "utm_medium", "utm_campaign")
UTM = ("utm_source", "utm_medium", "utm_campaign")


def tagged_spend(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """All spend rows of both exports with the exporting ``platform`` (vk, yandex)."""
    return (vk_ads.withColumn("platform", F.lit("vk"))
            .unionByName(ya_ads.withColumn("platform", F.lit("yandex"))))


def platform_daily_spend(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Spend per platform, campaign day and UTM triple, each export summed on its own.

    ``total_cost`` is null when every entry is null; ``entries`` counts rows,
    repeats included. A key present in both exports gives two rows.
    """
    return (tagged_spend(vk_ads, ya_ads)
            .groupBy("platform", *SPEND_KEY)
            .agg(F.sum("daily_spent").alias("total_cost"),
                 F.count(F.lit(1)).alias("entries")))


def ad_spend_union(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Each export's campaign-day totals concatenated without regrouping (a bag)."""
    return platform_daily_spend(vk_ads, ya_ads).select(*SPEND_KEY, "total_cost")


def ad_spend_once(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """One spend total per campaign day and UTM triple across both exports."""
    return (vk_ads.unionByName(ya_ads)
            .groupBy(*SPEND_KEY)
            .agg(F.sum("daily_spent").alias("total_cost")))


def spend_by_channel(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Totals, entries, campaigns and active days per platform, source and medium."""
    return (tagged_spend(vk_ads, ya_ads)
            .groupBy("platform", "utm_source", "utm_medium")
            .agg(F.sum("daily_spent").alias("total_cost"),
                 F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("utm_campaign").alias("campaigns"),
                 F.min("campaign_date").alias("first_day"),
                 F.max("campaign_date").alias("last_day")))


def triple_weights(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Per UTM triple: vk row count ``nv``, vk spend ``cv`` and yandex row count ``ny``.

    These are the multiplicities an undated join of a visit to both exports on
    the triple alone would produce, so reports can weight a visit by them
    instead of materialising the joined rows.
    """
    vk = vk_ads.groupBy(*UTM).agg(F.count(F.lit(1)).alias("nv"),
                                  F.sum("daily_spent").alias("cv"))
    ya = ya_ads.groupBy(*UTM).agg(F.count(F.lit(1)).alias("ny"))
    return vk.join(ya, list(UTM), "full")
