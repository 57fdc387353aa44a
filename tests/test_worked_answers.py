"""Reports on a small case whose answers were worked out by hand.

All rows are made up. Visitor a's later organic visit takes no credit; b has two leads
and either may be shown; c's lead comes at the instant of the visit; d's came before
it; e's source is upper-case and matches no spend; f has no medium and no lead.
"""

from __future__ import annotations

from datetime import date

import pytest

from adtrail import jobs
from adtrail.sources.tables import AD_SPEND_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA, MarketingTables
from tests.builders import WON, ts, write_tables

VISITS = """a 2023-06-01T10:00 vk cpc c1
a 2023-06-02T10:00 yandex cpc c1
a 2023-06-03T10:00 search organic -
b 2023-06-02T23:00 yandex cpc c1
c 2023-06-01T09:00 vk cpc c1
c 2023-06-08T09:00 telegram cpp c2
d 2023-06-01T12:00 vk cpc c1
e 2023-06-01T13:00 VK cpc c1
f 2023-06-29T08:00 direct - -"""
LEADS = [
    ("a", "001", "2023-06-06T10:00", 1000, WON, 142), ("b", "002", "2023-06-04T01:00", 600, WON, 142),
    ("b", "003", "2023-06-06T00:00", 0, "other", 143), ("c", "004", "2023-06-08T09:00", 300, WON, 142),
    ("d", "005", "2023-05-31T12:00", 900, WON, 142), ("e", "006", "2023-06-02T13:00", 50, "other", 143),
]
VK = [(1, 30), (1, 20), (9, 7)]
YANDEX = [(2, 100), (3, 40)]
DAY_1, DAY_2, DAY_8 = "2023-06-01", "2023-06-02", "2023-06-08"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The tables without b's second lead, so that b's shown lead is certain."""
    return _written(spark, tmp_path_factory, [row for row in LEADS if row[1] != "003"])


@pytest.fixture(scope="module")
def whole_folder(spark, tmp_path_factory):
    return _written(spark, tmp_path_factory, LEADS)


def _written(spark, tmp_path_factory, leads):
    visits = [(v, ts(t), *[None if x == "-" else x for x in rest]) for v, t, *rest in map(str.split, VISITS.splitlines())]
    spend = [[(date(2023, 6, day), source, "cpc", "c1", cost) for day, cost in rows] for source, rows in (("vk", VK), ("yandex", YANDEX))]
    return write_tables(MarketingTables(
        spark.createDataFrame(visits, SESSIONS_SCHEMA), spark.createDataFrame([(v, i, ts(t), *rest) for v, i, t, *rest in leads], LEADS_SCHEMA),
        *(spark.createDataFrame(rows, AD_SPEND_SCHEMA) for rows in spend)), str(tmp_path_factory.mktemp("worked")))


def _rows(df, *columns):
    """The rows in report order, every value as text."""
    return [" ".join("-" if r[c] is None else str(r[c]) for c in columns) for r in df.select(*columns).collect()]


PERFORMANCE = ("visit_date", "utm_source", "visitors_count", "total_cost", "leads_count", "purchase_count", "revenue")
ONCE = tuple("purchases_count" if c == "purchase_count" else c for c in PERFORMANCE)
ECONOMICS = ("utm_source", "cpu", "cpl", "cppu", "roi")
ANSWERS = {
    "last_paid_click_top10": (("visitor_id", "utm_source", "lead_id", "amount"), ["a yandex 001 1000", "b yandex 002 600", "c telegram 004 300", "e VK 006 50", "d vk - -"]),
    "campaign_performance_top15": (PERFORMANCE, [f"{DAY_2} yandex 2 200 2 2 1600", f"{DAY_8} telegram 1 - 1 1 300", f"{DAY_1} VK 1 - 1 0 -", f"{DAY_1} vk 1 50 0 0 -"]),
    "campaign_performance_cost_once_top15": (ONCE, [f"{DAY_2} yandex 2 100 2 2 1600", f"{DAY_8} telegram 1 - 1 1 300", f"{DAY_1} VK 1 - 1 0 -", f"{DAY_1} vk 1 50 0 0 -"]),
    "platform_performance": (PERFORMANCE, [f"{DAY_1} vk 2 100 1 1 300", f"{DAY_2} yandex 2 200 2 2 1600"]),
}
UNORDERED = {
    "platform_performance_cost_once": (ONCE, [f"{DAY_1} vk 2 50 1 1 300", f"{DAY_2} yandex 2 100 2 2 1600"]),
    "unit_economics_by_source": (ECONOMICS, ["vk 25.00 50.00 50.00 500.00", "yandex 50.00 50.00 50.00 1500.00"]),
    "channel_cost_revenue_once": (("utm_medium", "adv_costs", "revenue"), ["cpc 197 1600", "cpp - 300"]),
}


@pytest.mark.parametrize("name", ANSWERS)
def test_rows_and_their_order(spark, folder, name):
    columns, expected = ANSWERS[name]
    assert _rows(getattr(jobs, name)(spark, folder), *columns) == expected


@pytest.mark.parametrize("name", UNORDERED)
def test_rows_in_any_order(spark, folder, name):
    columns, expected = UNORDERED[name]
    assert sorted(_rows(getattr(jobs, name)(spark, folder), *columns)) == expected


def test_reports_on_all_leads(spark, whole_folder):
    funnel = jobs.daily_channel_funnel(spark, whole_folder)
    assert [tuple("-" if v is None else str(v) for v in r)[-5:] for r in funnel.collect()] == [
        ("4", "3", "3", "75.00", "100.00"), ("2", "3", "2", "150.00", "66.67"), ("1", "1", "1", "100.00", "100.00"),
        ("1", "1", "1", "100.00", "100.00"), ("1", "0", "0", "0.00", "-")]
    assert [str(v) for v in jobs.overall_conversion(spark, whole_folder).first()] == ["140.00", "85.71"]
    assert sorted(_rows(jobs.channel_cost_revenue_fanout(spark, whole_folder), "utm_medium", "adv_costs", "revenue")) == ["- - -", "cpc 171 7150", "cpp - 300", "organic - 1000"]
    assert [int(r[0]) for r in jobs.lead_close_p90(spark, whole_folder).collect()] == [4]
    timeline = jobs.visit_lead_timeline(spark, whole_folder).collect()
    assert len(timeline) == 10 and sum(r.lead_id is not None for r in timeline) == 8
    assert [r.visit_date for r in timeline] == sorted(r.visit_date for r in timeline)
    lifetime = jobs.first_touch_lifetime(spark, whole_folder).first()
    assert lifetime[0] == "cpc" and int(lifetime[1]) == 4


def test_either_lead_of_a_visitor_may_be_shown(spark, whole_folder):
    shown = {r.visitor_id: r.lead_id for r in jobs.last_paid_click_mart(spark, whole_folder).collect()}
    assert shown.pop("b") in ("002", "003")
    assert shown == {"a": "001", "c": "004", "d": None, "e": "006"}


def test_refresh_leaves_one_set_of_rows(spark, folder, tmp_path):
    from adtrail.plans.refresh import ingest, refresh_reports

    for _ in range(2):
        snapshot, _ = ingest(spark, folder, str(tmp_path))
        counts = {r.report: r.row_count for r in refresh_reports(spark, snapshot, str(tmp_path)).collect()}
    assert counts["last_paid_click_mart"] == 5
    for report, rows in counts.items():
        assert spark.read.parquet(f"{tmp_path}/reports/{report}").count() == rows


def test_store_takes_batches_of_one_kind(spark, folder, tmp_path):
    """A first batch of leads only, then visits that are all organic, no spend at all, and the rest."""
    from adtrail.plans.incremental import AttributionStore
    from adtrail.sources.tables import load_tables

    t, store = load_tables(spark, folder), AttributionStore(spark, str(tmp_path), buckets=4)
    organic = "medium is null or medium = 'organic'"
    store.apply("leads", leads=t.leads)
    store.apply("organic", sessions=t.sessions.where(organic))
    store.apply("nothing", vk_ads=t.vk_ads.limit(0))
    # A writer that died while it wrote a commit.
    (tmp_path / "_commits" / "_0000000003-x.json.tmp").write_text('{"seq": 3, "bat')
    AttributionStore(spark, str(tmp_path), buckets=4).apply("rest", sessions=t.sessions.where(f"not coalesce({organic}, true)"), vk_ads=t.vk_ads, ya_ads=t.ya_ads)
    stored = {(r.visitor_id, r.utm_source, r.lead_id) for r in AttributionStore(spark, str(tmp_path), buckets=4).mart().collect()}
    assert stored == {("a", "yandex", "001"), ("b", "yandex", "002"), ("c", "telegram", "004"), ("d", "vk", None), ("e", "VK", "006")}
