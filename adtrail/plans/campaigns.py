"""Campaign-day performance: visitors, cost, leads, purchases and revenue.

Rows of the attribution table are grouped by the credited visit's day and UTM
triple. Spend is attached per group after both sides are aggregated, so the
join is one-to-one whatever the number of visitors on a hot campaign-day.

Two cost conventions exist:

* ``campaign_performance``: the campaign statement's own arithmetic. The day's
  spend is joined to every visitor and summed again, so it counts once per
  visitor, and twice when both exports hold the key. Counts and revenue are
  multiplied by the number of matching spend entries in the same way.
* ``campaign_performance_cost_once``: each group's spend counted once from both
  exports, in the layout of the campaign extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.config import DEFAULT_RULES, Rules
from adtrail.functions.calendar import day_text
from adtrail.operators.spend import SPEND_KEY, UTM

GROUP = ("_day", *UTM)
FULL_COLUMNS = ("visit_date", *UTM, "visitors_count", "total_cost", "leads_count",
                "purchase_count", "revenue")
ONCE_COLUMNS = ("visit_date", "visitors_count", *UTM, "total_cost", "leads_count",
                "purchases_count", "revenue")


def attributed_groups(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per credited day and UTM triple: rows, visitors, leads, purchases and revenue."""
    purchase = F.col("status_id") == rules.purchase_status
    return (mart.withColumn("_day", F.to_date("visit_date"))
            .groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.count("visitor_id").alias("visitors"),
                 F.count("lead_id").alias("leads"),
                 F.count_if(purchase).alias("purchases"),
                 F.sum(F.when(purchase, F.col("amount"))).alias("revenue")))


def _spend_side(spend: DataFrame) -> DataFrame:
    return spend.select(F.col("campaign_date").alias("_day"),
                        *[F.col(c).alias(f"_s_{c}") for c in UTM], "_entries", "_cost")


def _join_spend(groups: DataFrame, spend: DataFrame) -> DataFrame:
    """Left-join one spend row per key onto the groups; null keys never match."""
    s = _spend_side(spend).withColumnRenamed("_day", "_s_day")
    cond = (groups["_day"] == s["_s_day"])
    for c in UTM:
        cond = cond & (groups[c] == s[f"_s_{c}"])
    return groups.join(s, cond, "left")


def campaign_performance(mart: DataFrame, spend_union: DataFrame,
                         rules: Rules = DEFAULT_RULES, limit: int | None = None) -> DataFrame:
    """Campaign-day metrics with the campaign statement's repeated spend.

    ``spend_union`` holds each export's per-key totals without regrouping, so a
    key can appear twice. Each attribution row is repeated once per matching
    entry; the totals below are that repetition written as multiplication.
    """
    per_key = spend_union.groupBy(*SPEND_KEY).agg(
        F.count(F.lit(1)).alias("_entries"), F.sum("total_cost").alias("_cost"))
    joined = _join_spend(attributed_groups(mart, rules), per_key)
    times = F.greatest(F.coalesce(F.col("_entries"), F.lit(0)), F.lit(1))
    result = joined.select(
        day_text("_day").alias("visit_date"), *UTM,
        (F.col("visitors") * times).alias("visitors_count"),
        (F.col("_rows") * F.col("_cost")).alias("total_cost"),
        (F.col("leads") * times).alias("leads_count"),
        (F.col("purchases") * times).alias("purchase_count"),
        (F.col("revenue") * times).alias("revenue"))
    return top_revenue(result, limit) if limit is not None else result


def campaign_performance_cost_once(mart: DataFrame, spend_once: DataFrame,
                                   rules: Rules = DEFAULT_RULES,
                                   limit: int | None = None) -> DataFrame:
    """Campaign-day metrics with each group's spend from both exports counted once."""
    per_key = spend_once.select(*SPEND_KEY, F.lit(1).alias("_entries"),
                                F.col("total_cost").alias("_cost"))
    joined = _join_spend(attributed_groups(mart, rules), per_key)
    result = joined.select(
        day_text("_day").alias("visit_date"),
        F.col("visitors").alias("visitors_count"), *UTM,
        F.col("_cost").alias("total_cost"),
        F.col("leads").alias("leads_count"),
        F.col("purchases").alias("purchases_count"),
        "revenue")
    return top_revenue(result, limit) if limit is not None else result


def top_revenue(performance: DataFrame, limit: int | None = 15) -> DataFrame:
    """Order by revenue (desc, nulls last), day, cost (desc, nulls first), then the triple."""
    ordered = performance.orderBy(F.col("revenue").desc_nulls_last(),
                                  F.col("visit_date").asc_nulls_last(),
                                  F.col("total_cost").desc_nulls_first(),
                                  *[F.col(c).asc_nulls_last() for c in UTM])
    return ordered.limit(limit) if limit is not None else ordered


def platform_order(performance: DataFrame) -> DataFrame:
    """The platform report's order: day, source, medium, cost desc nulls first, revenue desc."""
    return performance.orderBy(F.col("visit_date").asc_nulls_last(),
                               F.col("utm_source").asc_nulls_last(),
                               F.col("utm_medium").asc_nulls_last(),
                               F.col("total_cost").desc_nulls_first(),
                               F.col("revenue").desc_nulls_last(),
                               F.col("utm_campaign").asc_nulls_last())


def groups_without_spend(mart: DataFrame, spend_once: DataFrame,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Campaign-day groups with attributed visitors but no spend row for their key."""
    keys = spend_once.select(F.col("campaign_date").alias("_s_day"),
                             *[F.col(c).alias(f"_s_{c}") for c in UTM])
    groups = attributed_groups(mart, rules)
    cond = groups["_day"] == keys["_s_day"]
    for c in UTM:
        cond = cond & (groups[c] == keys[f"_s_{c}"])
    return (groups.join(keys, cond, "left_anti")
            .select(day_text("_day").alias("visit_date"), *UTM,
                    F.col("visitors").alias("visitors_count"),
                    F.col("leads").alias("leads_count")))


def spend_without_visitors(spend_once: DataFrame, last_paid: DataFrame) -> DataFrame:
    """Spend keys that no visitor's credited visit (by day and triple) can receive."""
    # One row per credited campaign-day, combined map-side, instead of one per visitor.
    credited = (last_paid.where(F.col("visit_date").isNotNull())
                .select(F.to_date("visit_date").alias("_day"),
                        *[F.col(c).alias(f"_v_{c}") for c in UTM])
                .distinct())
    cond = spend_once["campaign_date"] == credited["_day"]
    for c in UTM:
        cond = cond & (spend_once[c] == credited[f"_v_{c}"])
    return spend_once.join(credited, cond, "left_anti")
