"""Who the visitors are to each channel: shared audiences, time to purchase, and who may leave a lead next."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.config import DEFAULT_RULES, Rules
from adtrail.functions.calendar import whole_days_between
from adtrail.plans.journeys import NO_MEDIUM, dated_visits, first_purchase_since

# A sketch keeps at most 2 to this power of hashed visitors. Estimates are then off by about 0.4 % of the
# visitors of both channels together, and exact below that number.
SKETCH_SIZE = 16

# Named periods of visit days, both ends included; None leaves a side open.
Periods = dict[str, tuple[date | None, date | None]]
JUNE_HALVES: Periods = {
    "all": (None, None), "first_half": (date(2023, 6, 1), date(2023, 6, 15)), "second_half": (date(2023, 6, 16), date(2023, 6, 30)),
}


def daily_audiences(sessions: DataFrame) -> DataFrame:
    """A mergeable sketch of the distinct visitors per visit day and medium: ``day, medium, visitors``."""
    return (dated_visits(sessions)
            .groupBy(F.to_date("visit_date").alias("day"), F.coalesce("medium", F.lit(NO_MEDIUM)).alias("medium"))
            .agg(F.theta_sketch_agg("visitor_id", SKETCH_SIZE).alias("visitors")))


def channel_audience_overlap(audiences: DataFrame, periods: Periods) -> DataFrame:
    """Estimated visitors of each pair of mediums in each period, and of both, from ``daily_audiences``."""
    asked = audiences.sparkSession.createDataFrame([(name, *days) for name, days in periods.items()], "period string, since date, until date")
    inside = (F.col("since").isNull() | (F.col("day") >= F.col("since"))) & (F.col("until").isNull() | (F.col("day") <= F.col("until")))
    merged = (audiences.join(F.broadcast(asked), inside).groupBy("period", "medium")
              .agg(F.theta_union_agg("visitors", SKETCH_SIZE).alias("visitors")))
    first, second = (merged.select("period", F.col("medium").alias(f"medium_{s}"), F.col("visitors").alias(f"sketch_{s}")) for s in "ab")
    both = F.theta_intersection("sketch_a", "sketch_b")
    return first.join(second, "period").where("medium_a < medium_b").select(
        "period", "medium_a", "medium_b", F.theta_sketch_estimate("sketch_a").alias("visitors_a"),
        F.theta_sketch_estimate("sketch_b").alias("visitors_b"), F.theta_sketch_estimate(both).alias("shared"))


def purchase_survival_by_medium(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per medium of the first visit: the share of visitors without a purchase after each number of days.

    Visitors without a purchase count as long as they are observed, which is up to the latest lead
    (the Kaplan-Meier estimate). Days without a purchase have no row.
    """
    earliest = F.min(F.struct("visit_date", F.col("medium").isNull().alias("unnamed"), "medium")).alias("first")
    first = (dated_visits(sessions).groupBy("visitor_id").agg(earliest)
             .select("visitor_id", F.col("first.visit_date").alias("since"), F.col("first.medium").alias("medium")))
    end = leads.agg(F.max("created_at").alias("end"))
    days = whole_days_between("since", F.coalesce("sale_at", "end")).alias("days")
    per_day = (first.join(first_purchase_since(first, "since", leads, rules), "visitor_id", "left")
               .join(F.broadcast(end), F.col("since") <= F.col("end"))
               .groupBy("medium", days).agg(F.count(F.lit(1)).alias("visitors"), F.count("sale_at").alias("purchases")))
    later = Window.partitionBy("medium").orderBy(F.desc("days"))
    so_far = Window.partitionBy("medium").orderBy("days")
    return (per_day.withColumn("at_risk", F.sum("visitors").over(later)).where("purchases > 0")
            .select("medium", "days", "at_risk", "purchases", F.product(1 - F.col("purchases") / F.col("at_risk")).over(so_far).alias("share_without")))


def visitor_history(sessions: DataFrame, leads: DataFrame, until: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What is known of each visitor before ``until``: distinct ``visits``, days since the latest (``away``), and whether one was ``paid`` and a lead was ``left``."""
    visits = sessions.where(F.col("visitor_id").isNotNull() & (F.col("visit_date") < _time(until))).distinct()
    visitors = visits.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("visits"), whole_days_between(F.max("visit_date"), _time(until)).alias("away"),
        F.coalesce(F.max(F.col("medium").isin(*rules.paid_mediums)), F.lit(False)).alias("paid"))
    known = _left_lead(leads, None, until).withColumnRenamed("lead", "left")
    return visitors.join(known, "visitor_id", "left").fillna(False, ["left"])


def _time(at: datetime) -> Column:
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def _left_lead(leads: DataFrame, since: datetime | None, until: datetime) -> DataFrame:
    """Visitors with a lead created from ``since`` until before ``until``, with ``lead`` true."""
    within = F.col("created_at") < _time(until)
    if since:
        within &= F.col("created_at") >= _time(since)
    return leads.where(F.col("visitor_id").isNotNull() & within).select("visitor_id", F.lit(True).alias("lead")).distinct()


def _features(history: DataFrame) -> list[Column]:
    """Numbers that grow or fall with the chance of a lead. They take few different values, however many visitors there are."""
    rounded = F.floor(F.log2("visits") * 4) / 4
    return [rounded.alias("visits"), F.log2(F.least("away", F.lit(30)) + 1).alias("away"), F.col("paid").cast("double").alias("paid"), F.col("left").cast("double").alias("left")]


def fit_odds(features: np.ndarray, visitors: np.ndarray, leads: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a constant and the features in the log-odds of a lead (logistic regression by Newton's method)."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (leads - visitors * chance) - ridge * weights
        bend = (x.T * (visitors * chance * (1 - chance))) @ x + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def lead_propensity_scores(sessions: DataFrame, leads: DataFrame, cutoff: datetime, horizon_days: int = 14,
                           practice_days: int = 7, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score every visitor known before ``cutoff`` by the chance to leave a lead soon after it.

    The model learns from who left a lead in the last ``practice_days`` before the cutoff, given
    what was known before these. Only counts per combination of features reach the driver. ``left_lead``
    tells whether a lead followed within ``horizon_days``; it has no part in the score.
    """
    practice = cutoff - timedelta(days=practice_days)
    past = visitor_history(sessions, leads, practice, rules).join(_left_lead(leads, practice, cutoff), "visitor_id", "left")
    names = ["visits", "away", "paid", "left"]
    cells = (past.select(*_features(past), F.col("lead").isNotNull().cast("long").alias("lead")).groupBy(*names)
             .agg(F.count(F.lit(1)).alias("n"), F.sum("lead").alias("leads")).orderBy(*names).collect())
    table = np.array([tuple(r) for r in cells], float).reshape(-1, len(names) + 2)
    constant, *weights = (float(w) for w in fit_odds(table[:, :-2], table[:, -2], table[:, -1]))
    now = visitor_history(sessions, leads, cutoff, rules)
    odds = F.lit(constant)
    for weight, feature in zip(weights, _features(now), strict=True):
        odds += weight * feature
    followed = _left_lead(leads, cutoff, cutoff + timedelta(days=horizon_days))
    return now.withColumn("score", 1 / (1 + F.exp(-odds))).join(followed, "visitor_id", "left").select(
        "visitor_id", "visits", F.col("lead").isNotNull().alias("left_lead"), "score")
