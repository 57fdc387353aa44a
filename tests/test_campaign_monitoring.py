"""Levels of spend, refunds, purchase forecasts and the change feed, against plain versions on small made-up tables."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.config import PAID_MEDIUMS
from adtrail.plans.change_feed import append_changes
from adtrail.plans.forecast import campaign_purchase_forecast
from adtrail.plans.refunds import automated_clicks, invalid_click_refunds
from adtrail.plans.spend_levels import campaign_spend_change_points, level_starts
from adtrail.sources.tables import AD_SPEND_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA, load_tables
from tests.conftest import data_dir

START = datetime(2023, 6, 1)


def cut_cost(values: np.ndarray, starts: tuple[int, ...]) -> float:
    runs = np.split(values, starts[1:])
    noise = np.mean(np.diff(values) ** 2) / 2
    return sum(((run - run.mean()) ** 2).sum() for run in runs) + len(runs) * 3 * math.log(len(values)) * noise


def test_levels_cost_least_of_all_cuts():
    rng = np.random.default_rng(1)
    for _ in range(60):
        values = rng.integers(0, 9, 14).astype(float) + np.repeat(rng.integers(0, 4, 2) * 20, 7)
        cuts = [(0, *c) for k in range(4) for c in combinations(range(3, 12), k) if all(b - a >= 3 for a, b in zip((0, *c), (*c, 14), strict=True))]
        found = tuple(level_starts(values))
        assert cut_cost(values, found) == pytest.approx(min(cut_cost(values, c) for c in cuts))
        assert tuple(level_starts(values * 1000)) == found


def test_planted_changes_of_spend_are_found(spark):
    def spend(campaign, amounts):
        return [(date(2023, 6, 1) + timedelta(days=i), "vk", "cpc", campaign, amount) for i, amount in enumerate(amounts)]

    vk = spend("up", [100, 110, 90, 105, 95, 100, 500, 510, 490, 505, 495]) + spend("flat", [70] * 20) + spend(None, [5, None, 900])
    ya = spend("up", [0, 0, None, 0, 0, 0, 0, 100, 100, 100, 100])
    found = campaign_spend_change_points(spark.createDataFrame(vk, AD_SPEND_SCHEMA), spark.createDataFrame(ya, AD_SPEND_SCHEMA)).collect()
    june = {(r.utm_campaign, r.first_day.day, r.last_day.day): (r.days, r.level) for r in found}
    assert june == {("up", 1, 6): (6, 100), ("up", 7, 11): (5, 580), ("flat", 1, 20): (20, 70), (None, 1, 3): (2, 452.5)}


def test_bursts_of_visits_are_refunded(spark):
    rng = random.Random(6)

    def visit(visitor, hours, medium="cpc", campaign="a"):
        return visitor, START + timedelta(hours=hours), "vk", medium, campaign

    visits = [visit("burst", 20 + i / 2, rng.choice(["cpc", "organic"]), rng.choice("ab")) for i in range(12)]  # over midnight
    visits += [visit("just", 24 * i / 5) for i in range(12)] + [visit(f"v{i % 7}", rng.randrange(90), campaign=rng.choice(["a", "b", None])) for i in range(40)]
    own = defaultdict(list)
    for v in sorted(set(visits)):
        own[v[0]].append(v[1])
    automated = {v for v, times in own.items() if any(b - a < timedelta(hours=24) for a, b in zip(times, times[5:], strict=False))}
    assert "burst" in automated
    assert "just" not in automated  # the sixth visit comes exactly 24 hours after the first
    spend = [(date(2023, 6, 1 + i // 2), "vk", "cpc", "ab"[i % 2], rng.randrange(1, 99)) for i in range(9)] + [(date(2023, 6, 1), "vk", "cpc", None, 5)]
    cost, clicks, bad = defaultdict(int), defaultdict(int), defaultdict(int)
    for day, *labels, spent in spend + spend[:3]:
        cost[day, *labels] += spent
    for visitor, at, *labels in set(visits):
        if labels[1] in PAID_MEDIUMS:
            clicks[at.date(), *labels] += 1
            bad[at.date(), *labels] += visitor in automated
    sessions = spark.createDataFrame(visits + visits[:9], SESSIONS_SCHEMA)
    evidence = automated_clicks(sessions, most_visits=5)
    found = invalid_click_refunds(sessions, evidence, spark.createDataFrame(spend, AD_SPEND_SCHEMA), spark.createDataFrame(spend[:3], AD_SPEND_SCHEMA)).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == {
        k: (clicks[k], bad[k], cost[k], (Decimal(cost[k] * bad[k]) / clicks[k]).quantize(Decimal("0.01"), ROUND_HALF_UP)) for k in clicks if bad[k] and cost[k] and None not in k}


def test_forecasts_come_close_and_use_no_later_row(spark):
    cutoff = datetime(2023, 7, 1)
    t = load_tables(spark, data_dir("sf0.1"))
    rows = campaign_purchase_forecast(t.sessions, t.leads, cutoff).toPandas()
    per_day = rows.groupby("click_day")[["purchases_known", "purchases_final", "purchases_expected"]].sum()
    missed = (per_day.purchases_expected - per_day.purchases_final).abs().sum()
    assert missed < 0.5 * (per_day.purchases_final - per_day.purchases_known).sum()
    at = F.lit(cutoff).cast("timestamp_ntz")
    earlier = campaign_purchase_forecast(t.sessions.where(F.col("visit_date") < at), t.leads.where(F.col("created_at") < at), cutoff).toPandas()
    keys = ["click_day", "utm_source", "utm_medium", "utm_campaign"]
    a, b = (x.sort_values(keys, ignore_index=True)[[*keys, "purchases_known", "purchases_expected"]] for x in (rows, earlier))
    assert a.equals(b)
    assert (rows.purchases_expected >= rows.purchases_known).all()


@pytest.fixture(scope="module")
def events():
    rng = random.Random(9)

    def moment():
        return rng.choice([None, *[START + timedelta(hours=6 * rng.randrange(60)) for _ in range(30)]])

    visits = [(rng.choice([None, *"abcdefgh"]), moment(), rng.choice(["vk", "yandex", None]), rng.choice(["cpc", "tg", "organic"]), rng.choice(["x", None])) for _ in range(70)]
    leads = [(rng.choice([None, *"abcdefgh"]), str(i), moment(), rng.choice([None, 0, 100]), None, rng.choice([142, 142, 20])) for i in range(60)]
    return visits, leads


def states_by_day(visits, leads) -> dict:
    """Each visitor's state at the end of every day on which it changed."""
    found = {}
    visits, leads = ({x for x in rows if x[0] and x[at]} for rows, at in ((visits, 1), (leads, 2)))
    for visitor in "abcdefgh":
        before = None
        for day in (date(2023, 6, 1) + timedelta(days=i) for i in range(40)):
            clicks = [v for v in visits if v[0] == visitor and v[3] in PAID_MEDIUMS and v[1].date() <= day]
            if clicks:
                last = min(clicks, key=lambda v: (-v[1].timestamp(), *((x is None, x or "") for x in v[2:])))
                bought = [x[3] for x in leads if x[0] == visitor and x[5] == 142 and last[1] <= x[2] and x[2].date() <= day]
                amounts = [a for a in bought if a is not None]
                state = (*last[1:], len(bought), sum(amounts) if amounts else None)
                if state != before:
                    found[day, visitor] = ("changed" if before else "new", *state)
                before = state
    return found


def test_changes_are_logged_once_however_they_arrive(spark, events, tmp_path):
    visits, leads = events
    sessions, lead_rows = spark.createDataFrame(visits + visits[:20], SESSIONS_SCHEMA), spark.createDataFrame(leads + leads[:20], LEADS_SCHEMA)
    expected = states_by_day(visits, leads)
    for name, stops in (("at_once", [None]), ("in_parts", [date(2023, 6, 4), date(2023, 6, 4), date(2023, 6, 9), None, None])):
        for stop in stops:
            log = append_changes(spark, str(tmp_path / name), sessions, lead_rows, stop)
        rows = log.collect()
        assert {(r.change_day, r.visitor_id): tuple(r[2:]) for r in rows} == expected
        assert len(rows) == len(expected) > 40


def test_every_visitors_last_change_is_its_attribution(spark):
    last = jobs.attribution_change_feed(spark, data_dir("odd")).groupBy("visitor_id").agg(F.max_by("visit_date", "change_day").alias("at"))
    t = load_tables(spark, data_dir("odd"))
    dated = t.sessions.where("visitor_id is not null and visit_date is not null").where(F.col("medium").isin(*PAID_MEDIUMS))
    assert {tuple(r) for r in last.collect()} == {tuple(r) for r in dated.groupBy("visitor_id").agg(F.max("visit_date")).collect()}
