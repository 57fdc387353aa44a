"""How many purchases the clicks of recent days will bring in the end."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.config import DEFAULT_RULES, Rules
from adtrail.operators.running import latest_before
from adtrail.operators.stored import rows_sharing_keys, stored
from adtrail.operators.touch import UTM, one_visit_per_instant
from adtrail.plans.revision import dated_paid_visits, distinct_purchases


def credited_to_latest_click(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each purchase with the visitor's latest paid visit at or before it: ``created_at, visit_date`` and UTM labels."""
    purchases = distinct_purchases(leads, rules).select("visitor_id", "created_at")
    clicks = one_visit_per_instant(rows_sharing_keys(dated_paid_visits(sessions, rules), purchases, "visitor_id"))
    return (latest_before(purchases, clicks, "visitor_id", "created_at", "visit_date").where("touch is not null")
            .select("created_at", "touch.*"))


def still_to_come(clicks: dict[int, int], purchases: dict[tuple[int, int], int]) -> dict[int, float]:
    """Purchases to expect per click, by the age of its day, from ``clicks`` per age and ``purchases`` per age and days waited.

    The chance to buy after so many days is taken from the clicks that are old enough to tell. A click
    of some age can still bring what older ones brought after that age. Nothing is expected after
    a wait for which fewer than a twentieth of the clicks are old enough.
    """
    ages = np.arange(max(clicks, default=-1) + 1)
    at_age = np.array([clicks.get(int(a), 0) for a in ages], float)
    old_enough = np.cumsum(at_age[::-1])[::-1]
    bought = np.zeros(len(ages))
    for (age, waited), n in purchases.items():
        if waited < age:
            bought[waited] += n
    seen = np.append(old_enough[1:], 0)
    chance = np.divide(bought, seen, out=np.zeros(len(ages)), where=seen > at_age.sum() / 20)
    return {int(a): float(chance[a:].sum()) for a in ages}


def campaign_purchase_forecast(sessions: DataFrame, leads: DataFrame, cutoff: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per click day and UTM triple before ``cutoff``: purchases known by then, in the end, and expected in the end.

    What is still to come is learned from clicks and purchases before the cutoff. Only their counts
    per age and days waited reach the driver.
    """
    at = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    day = F.to_date("visit_date").alias("click_day")
    keys = ["click_day", *UTM]
    clicks = dated_paid_visits(sessions, rules).where(F.col("visit_date") < at).groupBy("visitor_id", "visit_date", *UTM).count()
    clicks = stored(clicks.groupBy(day, *UTM).agg(F.count(F.lit(1)).alias("clicks")))
    bought = stored(
        credited_to_latest_click(sessions, leads, rules).where(F.col("visit_date") < at)
        .groupBy(day, *UTM, F.datediff("created_at", "visit_date").alias("waited"), (F.col("created_at") < at).alias("known"))
        .agg(F.count(F.lit(1)).alias("purchases")))
    age = F.datediff(F.to_date(at), "click_day").alias("age")
    per_age = {r.age: r.n for r in clicks.groupBy(age).agg(F.sum("clicks").alias("n")).collect()}
    waited = {(r.age, r.waited): r.n for r in bought.where("known").groupBy(age, "waited").agg(F.sum("purchases").alias("n")).collect()}
    rates = sessions.sparkSession.createDataFrame(list(still_to_come(per_age, waited).items()), "age int, to_come double")
    counts = clicks.unionByName(bought, allowMissingColumns=True).groupBy(*keys).agg(
        F.sum("clicks").alias("clicks"), F.coalesce(F.sum(F.when(F.col("known"), F.col("purchases"))), F.lit(0)).alias("purchases_known"),
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases_final"))
    return counts.withColumn("age", age).join(F.broadcast(rates), "age", "left").select(
        *keys, "purchases_known", "purchases_final", (F.col("purchases_known") + F.col("clicks") * F.coalesce("to_come", F.lit(0.0))).alias("purchases_expected"))
