"""Shared audiences, time to purchase and lead scores, against plain versions on small made-up tables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.plans.audiences import channel_audience_overlap, daily_audiences, lead_propensity_scores, purchase_survival_by_medium
from adtrail.sources.tables import LEADS_SCHEMA, SESSIONS_SCHEMA, load_tables
from tests.conftest import data_dir

START = datetime(2023, 6, 1)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    visits = [(rng.choice([None, *(f"v{i}" for i in range(40))]), rng.choice([None, *[START + timedelta(hours=6 * rng.randrange(80)) for _ in range(30)]]),
               "vk", rng.choice(["cpc", "cpm", "organic", None]), "c") for _ in range(200)]
    leads = [(f"v{rng.randrange(45)}", str(i), rng.choice([None, *[START + timedelta(hours=6 * rng.randrange(90)) for _ in range(30)]]), 5, None, rng.choice([142, 142, 20])) for i in range(50)]
    return visits, leads


@pytest.fixture(scope="module")
def tables(spark, rows):
    visits, leads = rows
    return spark.createDataFrame(visits + visits[:20], SESSIONS_SCHEMA), spark.createDataFrame(leads + leads[:9], LEADS_SCHEMA)


def test_small_audiences_are_counted_exactly(tables, rows):
    periods = {"all": (None, None), "week": (date(2023, 6, 5), date(2023, 6, 11)), "never": (date(2020, 1, 1), date(2020, 1, 2))}
    found = {tuple(r[:3]): tuple(r[3:]) for r in channel_audience_overlap(daily_audiences(tables[0]), periods).collect()}
    expected = {}
    for period, (since, until) in periods.items():
        own = defaultdict(set)
        for visitor, at, _, medium, _ in rows[0]:
            if visitor and at and (since is None or since <= at.date() <= until):
                own[medium or "(none)"].add(visitor)
        expected |= {(period, a, b): (len(own[a]), len(own[b]), len(own[a] & own[b])) for a in own for b in own if a < b}
    assert found == expected
    assert {period for period, *_ in found} == {"all", "week"}


def test_large_audiences_are_estimated_closely(spark):
    n = 600_000  # far more than a sketch holds
    visits = spark.range(n).select(F.col("id").cast("string").alias("visitor_id"), F.lit(START).cast("timestamp_ntz").alias("visit_date"), F.lit("vk").alias("source"),
                                   F.explode(F.when(F.col("id") % 10 == 0, F.array(F.lit("cpc"), F.lit("tg"))).when(F.col("id") % 3 == 0, F.array(F.lit("cpc"))).otherwise(F.array(F.lit("tg")))).alias("medium"), F.lit("c").alias("campaign"))
    exact = {r.medium: r.n for r in visits.groupBy("medium").agg(F.count_distinct("visitor_id").alias("n")).collect()}
    found = channel_audience_overlap(daily_audiences(visits), {"all": (None, None)}).collect()[0]
    assert [found.visitors_a, found.visitors_b, found.shared] == pytest.approx([exact["cpc"], exact["tg"], n // 10], abs=0.02 * n)


def test_survival_of_a_case_worked_by_hand(spark):
    """Of a's five visitors one buys after 1 day and one after 3; one is observed for 2 days only, and one came too late to be observed."""
    def visit(visitor, day, medium="a"):
        return visitor, START + timedelta(days=day), "vk", medium, "c"

    visits = [visit("p", 0), visit("p", 0, None), visit("p", 2, "b"), visit("q", 0), visit("r", 0), visit("s", 2), visit("t", 9), visit("u", 1, None)]
    leads = [("p", "1", START + timedelta(days=1, hours=3), 5, None, 142), ("p", "2", START + timedelta(days=2), 5, None, 142), ("q", "3", START + timedelta(days=3), 5, None, 142),
             ("q", "4", START - timedelta(days=3), 5, None, 142), (None, "5", START + timedelta(days=4), 5, None, 20), ("u", "6", START + timedelta(days=1), 5, None, 142)]
    found = purchase_survival_by_medium(spark.createDataFrame(visits, SESSIONS_SCHEMA), spark.createDataFrame(leads, LEADS_SCHEMA)).collect()
    assert {tuple(r[:2]): (r.at_risk, r.purchases, pytest.approx(r.share_without)) for r in found} == {
        ("a", 1): (4, 1, 3 / 4), ("a", 3): (2, 1, 3 / 8), (None, 0): (1, 1, 0)}


def test_later_rows_change_no_score(spark):
    cutoff = datetime(2023, 6, 16)
    t = load_tables(spark, data_dir("sf0.01"))
    sessions, leads = t.sessions.where(F.col("visit_date") < F.lit(cutoff).cast("timestamp_ntz")), t.leads.where(F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz"))
    found = {r.visitor_id: r for r in lead_propensity_scores(t.sessions, t.leads, cutoff).collect()}
    earlier = {r.visitor_id: r for r in lead_propensity_scores(sessions, leads, cutoff).collect()}
    assert {v: r.score for v, r in found.items()} == {v: r.score for v, r in earlier.items()}
    assert not any(r.left_lead for r in earlier.values())


def test_scores_find_leads_at_least_as_well_as_visits(spark):
    rows = jobs.lead_propensity_scores(spark, data_dir("sf0.1")).toPandas()
    assert rows.visitor_id.is_unique
    assert rows.score.between(0, 1).all()

    def found_first(column: str) -> float:
        """The chance that a visitor who left a lead has a higher value than one who did not."""
        ranks, left = rows[column].rank(), rows.left_lead
        return (ranks[left].sum() - left.sum() * (left.sum() + 1) / 2) / (left.sum() * (~left).sum())

    assert found_first("score") > found_first("visits") + 0.005
