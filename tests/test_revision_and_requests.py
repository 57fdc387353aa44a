"""Reports over later clicks and user requests, against plain versions on small made-up tables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from adtrail import jobs
from adtrail.config import PAID_MEDIUMS
from adtrail.plans.requests import CampaignRequest
from adtrail.plans.revision import multi_touch_attribution
from adtrail.sources.tables import AD_SPEND_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA, MarketingTables
from tests.builders import VK, YA, small_tables, write_tables

START = datetime(2023, 6, 1)


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    """Made-up visits and leads at whole six hours, so that many share an instant; some rows are repeated."""
    rng = random.Random(4)

    def moment():
        return rng.choice([None, *[START + timedelta(hours=6 * rng.randrange(100)) for _ in range(30)]])

    visits = [(rng.choice([None, *"aaabcdefgh"]), moment(), rng.choice(["vk", "yandex", None]),
               rng.choice(["cpc", "cpm", "organic"]), rng.choice(["c1", None])) for _ in range(150)]
    leads = [(rng.choice([None, *"aaabcdefgh"]), str(i), moment(), rng.choice([None, 0, 100, 250]), None,
              rng.choice([142, 142, 143, None])) for i in range(60)]
    folder = str(tmp_path_factory.mktemp("revision"))
    write_tables(MarketingTables(
        spark.createDataFrame(visits + visits[:20], SESSIONS_SCHEMA), spark.createDataFrame(leads + leads[:9], LEADS_SCHEMA),
        spark.createDataFrame(VK, AD_SPEND_SCHEMA), spark.createDataFrame(YA, AD_SPEND_SCHEMA)), folder)
    clicks = {v for v in visits if v[0] and v[1] and v[3] in PAID_MEDIUMS}
    return folder, clicks, [x for x in leads if x[0] and x[2] and x[5] == 142]


def test_purchases_are_shared_among_all_earlier_clicks(spark, case):
    folder, clicks, purchases = case
    expected = defaultdict(lambda: [0, 0.0, 0.0, 0.0, 0.0])
    for visitor, _, at, amount, _, _ in purchases:
        own = [c for c in clicks if c[0] == visitor and c[1] <= at]
        weights = [2 ** (-((at - c[1]) / timedelta(days=7))) for c in own]
        for triple in {c[2:] for c in own}:
            expected[triple][0] += 1
        for click, weight in zip(own, weights, strict=True):
            for i, share in enumerate((1 / len(own), weight / sum(weights))):
                expected[click[2:]][1 + i] += share
                expected[click[2:]][3 + i] += share * (amount or 0)
    rows = jobs.multi_touch_attribution(spark, folder).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == {k: pytest.approx(v) for k, v in expected.items()}


def test_clicks_of_any_date_share_purchases(spark):
    """Also where the only clicks are decades old, or a visitor has clicked every year for a century."""
    at = datetime(2050, 3, 1, 12)
    clicks = [("old", datetime(1970, 1, 1), "a"), ("two", at - timedelta(days=7), "b"), ("two", at, "c"), ("far", datetime(1970, 1, 1), "d"), ("far", at, "e"),
              *(("yearly", datetime(year, 3, 1, 12), str(year)) for year in range(1960, 2051))]
    sessions = spark.createDataFrame([(v, t, "vk", "cpc", c) for v, t, c in clicks], SESSIONS_SCHEMA)
    leads = spark.createDataFrame([(v, v, at, 300, None, 142) for v in ("old", "two", "far", "yearly")], LEADS_SCHEMA)
    found = {r.utm_campaign: (r.purchases_recent, r.revenue_recent) for r in multi_touch_attribution(sessions, leads).collect()}
    assert [found[c][0] for c in "abcde"] == pytest.approx([1, 1 / 3, 2 / 3, 0, 1])
    assert found["2050"] == pytest.approx((1, 300))
    assert found["1960"][0] < 1e-30
    assert sum(p for p, _ in found.values()) == pytest.approx(4)


def test_each_day_is_restated_as_known_at_every_later_day(spark, case):
    folder, clicks, purchases = case
    days, expected = sorted({c[1].date() for c in clicks} | {p[2].date() for p in purchases}), {}
    for day in days:
        latest = defaultdict(lambda: datetime.min)
        for c in clicks:
            if c[1].date() <= day:
                latest[c[0]] = max(latest[c[0]], c[1])
        for visitor, click in latest.items():
            row = expected.setdefault((day, click.date()), [0, 0, None])
            row[0] += 1
            for p in purchases:
                if p[0] == visitor and click <= p[2] and p[2].date() <= day:
                    row[1] += 1
                    row[2] = row[2] if p[3] is None else (row[2] or 0) + p[3]
    rows = jobs.attribution_restatement_by_day(spark, folder).collect()
    assert {tuple(r[:2]): list(r[2:]) for r in rows} == expected and len(rows) == len(expected)


def test_payback_adds_up_over_the_following_weeks(spark, case):
    folder, clicks, purchases = case
    latest = {}
    for c in clicks:
        latest[c[0]] = max(latest.get(c[0], datetime.min), c[1])
    undated = {r[0] for r in spark.read.parquet(f"{folder}/sessions.parquet").where("visit_date is null and medium in ('cpc', 'cpm')").collect()}
    credited = [(latest[p[0]], p) for p in purchases if p[0] in latest and p[0] not in undated and latest[p[0]] <= p[2]]
    rows = jobs.campaign_payback_by_week(spark, folder).collect()
    found = defaultdict(int)
    for r in rows:
        found[r.month, r.number_of_week, r.weeks_after] += r.purchases
        before = [x.revenue for x in rows if x[:5] == r[:5] and x.weeks_after <= r.weeks_after and x.revenue is not None]
        assert r.revenue_to_date == (sum(before) if before else None)
    expected = defaultdict(int)
    for click, p in credited:
        expected[f"{click:%Y-%m}", str((click.day - 1) // 7 + 1), (p[2] - click).days // 7] += 1
    assert found == expected


def test_requests_choose_mediums_sources_and_limit(spark, tmp_path):
    folder = write_tables(small_tables(spark), str(tmp_path))
    asked = [CampaignRequest("tg", ["tg"]), CampaignRequest("capitals", ["CPC"], ["VK"]), CampaignRequest("best", limit=1)]
    rows = {(r.request, r.utm_source, r.visitors_count, r.revenue) for r in jobs.requested_campaign_reports(spark, folder, asked).collect()}
    assert rows == {("tg", "telegram", 1, None), ("capitals", "VK", 1, None), ("best", "yandex", 1, 100000)}


def test_clean_visits_merge_repeats_and_set_unusable_rows_aside(spark, tmp_path):
    at = START
    visits = [("a", at, " VK", "CPC", "Лето?utm_content=x"), ("a", at, "vk", "cpc ", "лето"), ("a", at, "", "cpc", " ? "),
              (None, at, "vk", "cpc", "c"), ("a", None, "vk", "cpc", "c"), (None, None, None, None, None)]
    tables = small_tables(spark)._replace(sessions=spark.createDataFrame(visits, SESSIONS_SCHEMA))
    folder = write_tables(tables, str(tmp_path))
    assert {tuple(r) for r in jobs.clean_visits_load(spark, folder).collect()} == {("a", at, "vk", "cpc", "лето", 2), ("a", at, None, "cpc", None, 1)}
    from adtrail.sources.outputs import read_current

    assert {r.reason for r in read_current(spark, "unusable_visits").collect()} == {"no_visitor", "no_time", "no_visitor,no_time"}


def test_published_reports_agree_after_repeated_refreshes(spark, case):
    for _ in range(2):
        checks = jobs.published_reports_reconciliation(spark, case[0]).collect()
    assert len(checks) == 6 and all(r.agrees for r in checks)
