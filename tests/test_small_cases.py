"""Hand-checked results on the small made-up tables, and every report against its SQL there."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.operators.spend import ad_spend_once, ad_spend_union
from adtrail.plans import attribution, campaigns
from adtrail.plans.sql import report_sql, reports_with_sql
from tests.builders import small_tables, write_tables
from tests.compare import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module")
def tables(spark):
    return small_tables(spark)


@pytest.fixture(scope="module")
def tables_dir(spark, tables):
    return write_tables(tables, tempfile.mkdtemp(prefix="adtrail-small-"))


def rows_by_visitor(df):
    return {r.visitor_id: r for r in df.collect()}


def test_mart_picks_latest_paid_visit_and_a_later_lead(tables):
    mart = rows_by_visitor(attribution.last_paid_click(tables.sessions, tables.leads))
    assert set(mart) == {"a", "c", None, "d", "e"}
    a = mart["a"]
    assert (a.visit_date, a.utm_source, a.utm_campaign) == (
        datetime(2023, 6, 3, 12), "yandex", "summer")
    assert a.lead_id == "0000000002"          # the earlier lead precedes the credited click
    assert mart["c"].visit_date is None and mart["c"].lead_id is None   # undated ranks latest
    assert mart[None].lead_id is None
    assert mart["d"].utm_campaign == "beta"    # tie at one instant: larger label
    assert mart["d"].lead_id == "0000000004"   # a lead at the very same instant qualifies
    assert mart["e"].lead_id == "0000000006"   # the most recent lead after the click


def test_top_ten_order(tables):
    mart = attribution.last_paid_click(tables.sessions, tables.leads)
    order = [r.visitor_id for r in attribution.top_by_amount(mart, 10).collect()]
    # a and d carry amounts; the rest have none and sort by visit date, undated last.
    assert order == ["a", "d", None, "e", "c"]


def test_cost_repeats_per_visitor_and_once(tables):
    mart = attribution.last_paid_click(tables.sessions, tables.leads)
    full = campaigns.campaign_performance(mart, ad_spend_union(tables.vk_ads, tables.ya_ads))
    once = campaigns.campaign_performance_cost_once(mart, ad_spend_once(tables.vk_ads,
                                                                        tables.ya_ads))
    f = {(r.visit_date, r.utm_campaign): r for r in full.collect()}
    o = {(r.visit_date, r.utm_campaign): r for r in once.collect()}
    # 2023-06-03 yandex/cpc/summer: one visitor, a key in both exports (300 + 700).
    assert f[("2023-06-03", "summer")].total_cost == 1000
    assert f[("2023-06-03", "summer")].visitors_count == 2      # doubled by the two entries
    assert f[("2023-06-03", "summer")].revenue == 200000
    assert o[("2023-06-03", "summer")].total_cost == 1000
    assert o[("2023-06-03", "summer")].visitors_count == 1
    assert o[("2023-06-03", "summer")].revenue == 100000
    # 2023-06-04 vk/cpc/beta: repeated entries are summed.
    assert o[("2023-06-04", "beta")].total_cost == 200
    # Undated visitor c: a group with a null day and no spend.
    assert o[(None, "spring")].total_cost is None


def test_unattributed_reasons(tables):
    got = {r.lead_id: r.reason for r in attribution.unattributed_leads(
        tables.sessions, tables.leads).collect()}
    assert got == {"0000000007": "no_visitor", "0000000008": "no_visitor",
                   "0000000009": "lead_before_visits"}


@pytest.mark.parametrize("name", reports_with_sql())
def test_report_matches_sql_on_small_tables(spark, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, report_sql(name))
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_spend_union_keeps_key_from_both_exports(tables):
    rows = ad_spend_union(tables.vk_ads, tables.ya_ads).where(
        F.col("campaign_date") == date(2023, 6, 3)).collect()
    assert sorted(r.total_cost for r in rows) == [300, 700]
