"""How attribution moves and pays back after the click.

``campaign_payback_by_week`` follows the revenue of a week's credited clicks over
the weeks after them. ``attribution_restatement_by_day`` shows what a report of
each day would have said about every earlier day. ``multi_touch_attribution``
shares purchases among all paid clicks before them instead of the latest alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.config import DEFAULT_RULES, Rules
from adtrail.functions.calendar import month_text, week_of_month
from adtrail.operators.hot_keys import rows_of_keys
from adtrail.operators.running import fading_totals, latest_before, running_totals
from adtrail.operators.stored import rows_sharing_keys, stored
from adtrail.operators.touch import UTM, matchable_leads, paid_visits
from adtrail.plans.attribution import credited_purchases


def distinct_purchases(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchase leads with a visitor and a time; rows that share a lead_id are copies."""
    return (matchable_leads(leads).where(F.col("status_id") == rules.purchase_status)
            .dropDuplicates(["lead_id"]))


def dated_paid_visits(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Paid visits whose visitor and time are known."""
    return (paid_visits(sessions, rules.paid_mediums)
            .where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()))


def campaign_payback_by_week(sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame,
                             ya_ads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per click week and UTM triple: purchases and revenue in each following week, and the week's spend.

    ``weeks_after`` counts completed 7-day periods from the credited click to the
    purchase; weeks without a purchase have no row. ``cost`` is the spend of the
    click week and is the same on all its rows.
    """
    def click_week(day: str) -> list:
        return [month_text(day).alias("month"), week_of_month(day).alias("number_of_week")]

    week = ["month", "number_of_week", *UTM]
    credited = credited_purchases(sessions, distinct_purchases(leads, rules), rules)
    paid_back = (credited.groupBy(*click_week("visit_date"), *UTM,
                                  F.floor(F.col("days") / 7).alias("weeks_after"))
                 .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue")))
    to_date = (Window.partitionBy(*week).orderBy("weeks_after")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spend = (vk_ads.unionByName(ya_ads).groupBy(*click_week("campaign_date"), *UTM)
             .agg(F.sum("daily_spent").alias("cost")))
    return (paid_back.withColumn("revenue_to_date", F.sum("revenue").over(to_date))
            .join(spend, week, "left")
            .select(*week, "weeks_after", "purchases", "revenue", "revenue_to_date", "cost"))


def attribution_restatement_by_day(sessions: DataFrame, leads: DataFrame,
                                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per report day and visit day: credited visitors, purchases and revenue as known at the report day's end.

    A visitor is credited to one visit day from that day until the next day with a
    paid visit, and a purchase from its own day until then. Both become a change at
    the first day and one at the end, so that only changes per pair of days are summed.
    """
    visits, purchases = dated_paid_visits(sessions, rules), distinct_purchases(leads, rules)
    by_visitor = Window.partitionBy("visitor_id").orderBy("visit_day")
    credited = (visits.groupBy("visitor_id", F.to_date("visit_date").alias("visit_day"))
                .agg(F.max("visit_date").alias("last_visit"))
                .withColumn("until", F.lead("visit_day").over(by_visitor)))
    bought = purchases.select("visitor_id", "created_at", "amount", F.to_date("created_at").alias("since"))
    # Only the latest day whose last visit precedes the purchase can hold it, so no pairs are formed.
    buyers_days = rows_sharing_keys(credited.select("visitor_id", "last_visit", "visit_day", "until"), bought, "visitor_id")
    kept = (latest_before(bought, buyers_days, "visitor_id", "created_at", "last_visit", touch_as="day")
            .where(F.col("day").isNotNull() & (F.col("day.until").isNull() | (F.col("since") < F.col("day.until"))))
            .select("day.visit_day", "since", "day.until", "amount"))
    facts = (credited.select("visit_day", F.col("visit_day").alias("since"), "until",
                             F.lit(1).alias("visitors"))
             .unionByName(kept.select("visit_day", "since", "until", F.lit(1).alias("purchases"),
                                      F.col("amount").alias("revenue"),
                                      F.col("amount").isNotNull().cast("int").alias("amounts")),
                          allowMissingColumns=True))
    measures = ["visitors", "purchases", "revenue", "amounts"]
    ends = F.explode(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("sign")),
                             F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"))))
    changes = (facts.withColumn("end", ends).where(F.col("end.day").isNotNull())
               .groupBy("visit_day", F.col("end.day").alias("report_day"))
               .agg(*[F.sum(F.col(m) * F.col("end.sign")).alias(m) for m in measures]))
    # One row per day with a visit or purchase: the calendar bounds this window and the grid.
    days = (visits.select(F.to_date("visit_date").alias("report_day"))
            .unionByName(purchases.select(F.to_date("created_at").alias("report_day"))).distinct())
    first = F.min("report_day").over(Window.partitionBy(F.lit(1)))
    grid = days.withColumn("first", first).select(
        "report_day", F.explode(F.sequence("first", "report_day")).alias("visit_day"))
    so_far = (Window.partitionBy("visit_day").orderBy("report_day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = (grid.join(changes, ["visit_day", "report_day"], "left")
             .withColumns({m: F.coalesce(F.sum(m).over(so_far), F.lit(0)) for m in measures}))
    return (known.where("visitors > 0")
            .select("report_day", "visit_day", "visitors", "purchases",
                    F.when(F.col("amounts") > 0, F.col("revenue")).alias("revenue")))


def multi_touch_attribution(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES,
                            half_life_days: float = 7) -> DataFrame:
    """Per UTM triple: its share of all purchases that follow one of its paid clicks.

    A purchase is shared among all its visitor's paid clicks at or before it, evenly
    and by recency (a click's weight halves every ``half_life_days``). No pairs of
    clicks and purchases are formed: purchases are added up at the latest click before
    them, totals over the earlier clicks give their shares, and totals over the later
    purchases give what each click receives.
    """
    sold = distinct_purchases(leads, rules).select("visitor_id", "created_at", F.coalesce("amount", F.lit(0)).cast("double").alias("amount"))
    clicks = (rows_sharing_keys(dated_paid_visits(sessions, rules), sold, "visitor_id").distinct()
              .select("visitor_id", F.col("visit_date").alias("at"), *UTM, F.lit(1.0).alias("clicks")))
    purchases = latest_before(sold, clicks.select("visitor_id", "at"), "visitor_id", "created_at", "at").where("touch is not null")
    bought = stored(purchases.groupBy("visitor_id", F.col("touch.at").alias("at")).agg(
        F.count(F.lit(1)).alias("touched"), F.sum("amount").alias("amount")))
    clicks = stored(rows_of_keys(clicks, bought, "visitor_id").withColumn("weights", F.col("clicks")))
    events = bought.unionByName(clicks.drop(*UTM), allowMissingColumns=True)
    evenly = running_totals(events, "visitor_id", "at", ["clicks"]).where("touched > 0").select(
        "visitor_id", "at", "touched", (F.col("touched") / F.col("clicks")).alias("even"),
        (F.col("amount") / F.col("clicks")).alias("even_amount"))
    recently = fading_totals(events, "visitor_id", "at", ["weights"], half_life_days).where("touched > 0").select(
        "visitor_id", "at", (F.col("touched") / F.col("weights")).alias("recent"),
        (F.col("amount") / F.col("weights")).alias("recent_amount"))

    def received(shares: DataFrame, sums: list[str], *half_life: float) -> DataFrame:
        totals = fading_totals if half_life else running_totals
        after = totals(clicks.unionByName(shares, allowMissingColumns=True), "visitor_id", "at", sums, *half_life, backwards=True)
        return after.where("clicks > 0")

    even = received(evenly, ["touched", "even", "even_amount"]).groupBy("visitor_id", *UTM).agg(
        # A triple's first click is followed by all purchases that the triple touches.
        F.max("touched").alias("touched"), F.sum("even").alias("even"), F.sum("even_amount").alias("even_amount"))
    recent = received(recently, ["recent", "recent_amount"], half_life_days).groupBy("visitor_id", *UTM).agg(
        F.sum("recent").alias("recent"), F.sum("recent_amount").alias("recent_amount"))
    return (even.unionByName(recent, allowMissingColumns=True).groupBy(*UTM).agg(
        F.sum("touched").alias("purchases_touched"), F.sum("even").alias("purchases_even"),
        F.sum("recent").alias("purchases_recent"), F.sum("even_amount").alias("revenue_even"),
        F.sum("recent_amount").alias("revenue_recent")).where("purchases_touched > 0"))
