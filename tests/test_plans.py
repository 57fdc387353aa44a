"""Physical plans: built-in expressions only, no pair-producing joins, pushdown and pruning."""

from __future__ import annotations

import pytest

from adtrail import jobs
from tests.conftest import data_dir

# Reports planned as plain DataFrames (no writes, no streams).
LAZY = [
    "paid_visits", "platform_paid_visits", "non_organic_visits", "won_leads", "purchase_leads",
    "lead_payment_flags", "visit_calendar_labels", "visit_lead_pairs", "visit_lead_timeline",
    "unattributed_leads", "last_paid_visit", "first_visit", "first_touch_won_pairs",
    "first_touch_lifetime", "first_vs_last_touch_by_medium", "last_paid_click_top10",
    "multi_lead_visitors", "lead_close_p90", "lead_close_p90_by_campaign",
    "lead_close_p90_by_medium", "approx_lead_close_p90", "lead_close_days_histogram",
    "daily_spend_by_campaign", "ad_spend_union", "ad_spend_once", "spend_by_channel",
    "spend_without_attributed_visitors", "campaign_performance_top15",
    "campaign_performance_cost_once_top15", "platform_performance",
    "platform_performance_cost_once", "attributed_visitors_without_spend",
    "unit_economics_by_source", "unit_economics_by_medium", "unit_economics_by_campaign",
    "unit_economics_by_day", "daily_channel_funnel", "weekly_channel_funnel",
    "overall_conversion", "channel_cost_revenue_fanout", "channel_cost_revenue_once",
    "daily_cost_revenue", "daily_traffic_by_source", "approx_daily_channel_visitors",
    "lead_close_p90_by_source", "campaign_spend_pacing", "attributed_revenue_by_week",
    "campaign_budget_alerts", "lead_response_by_status", "campaign_spend_share_by_week",
    "paid_visit_gap_days", "first_to_last_touch_days", "conversion_paths",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_python_and_no_pair_blowup(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_paid_filter_and_columns_reach_the_scan(spark):
    df = jobs.last_paid_visit(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [In(medium, [cpa,cpc,cpm,cpp,social,tg,youtube])]" in plan
    assert "ReadSchema: struct<visitor_id:string,visit_date:timestamp_ntz,source:string," \
           "medium:string,campaign:string>" in plan


def test_spend_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.channel_cost_revenue_once(spark, data_dir("sf0.001")))
    assert "struct<utm_medium:string,daily_spent:bigint>" in plan


def test_attribution_picks_rows_by_aggregate_not_window(spark):
    plan = plan_text(jobs.last_paid_click_top10(spark, data_dir("sf0.001")))
    assert "Window" not in plan
    assert "partial_max" in plan          # combined before the shuffle
    assert "TakeOrderedAndProject" in plan


def test_funnel_windows_are_partitioned_by_visitor_hour(spark):
    plan = plan_text(jobs.daily_channel_funnel(spark, data_dir("sf0.001")))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "visitor_id" in line


@pytest.mark.parametrize("name", ["daily_channel_funnel", "weekly_channel_funnel", "overall_conversion", "channel_cost_revenue_fanout"])
def test_funnels_scan_the_visits_once(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    df.collect()
    executed = plan_text(df).split("== Initial Plan ==")[0]
    scans = [line for line in executed.splitlines() if "FileScan parquet" in line and "sessions.parquet" in line]
    assert len(scans) == 1
