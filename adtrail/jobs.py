"""One job per report: read the raw tables from a folder and build the report.

Each function takes a session and the folder holding ``sessions.parquet``,
``leads.parquet``, ``vk_ads.parquet`` and ``ya_ads.parquet`` and returns the
report as a DataFrame. Reports whose definition includes writing a table write
it under the session's output folder (see ``adtrail.sources.outputs``) and
return the table as written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.config import DEFAULT_RULES
from adtrail.operators import spend as spend_ops
from adtrail.operators.touch import (LEAD_COLUMNS, credit_leads, first_visit as
                                     first_visit_op, paid_visits as paid_visits_op,
                                     visits_with_later_leads)
from adtrail.plans import (attribution, audiences, campaigns, change_feed, channels, closing, economics,
                           forecast, funnel, journeys)
from adtrail.plans import leads as lead_plans
from adtrail.plans import lifetime, quality, refunds, revision, spend_levels, traffic
from adtrail.plans import requests as requests_plan
from adtrail.sources.outputs import publish
from adtrail.sources.tables import load_tables

RULES = DEFAULT_RULES
UTM = ("utm_source", "utm_medium", "utm_campaign")


# --- visits and leads -------------------------------------------------------

def paid_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All visits through a paid medium, labels renamed to utm_*."""
    return paid_visits_op(load_tables(spark, tables_dir).sessions, RULES.paid_mediums)


def platform_paid_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid visits whose source is exactly one of the two ad platforms."""
    return paid_visits_op(load_tables(spark, tables_dir).sessions, RULES.paid_mediums,
                          RULES.platform_sources)


def non_organic_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits with a known medium other than organic."""
    return funnel.non_organic_visits(load_tables(spark, tables_dir).sessions,
                                     RULES.organic_medium)


def won_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads closed as a successful sale."""
    return lifetime.won_leads(load_tables(spark, tables_dir).leads, RULES)


def purchase_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads with the purchase status."""
    return lifetime.purchase_leads(load_tables(spark, tables_dir).leads, RULES)


def lead_payment_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead with paying, blanked revenue and purchase flags."""
    return lead_plans.lead_payment_flags(load_tables(spark, tables_dir).leads, RULES)


def visit_calendar_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit with the dashboard's calendar labels."""
    return traffic.visit_calendar_labels(load_tables(spark, tables_dir).sessions)


def visit_lead_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit with every later lead of its visitor; visits without one stay once."""
    t = load_tables(spark, tables_dir)
    return visits_with_later_leads(t.sessions, t.leads).select(
        "visitor_id", "visit_date", "source", "medium", "campaign", *LEAD_COLUMNS)


def visit_lead_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit day, medium and each later lead id, sorted by day."""
    t = load_tables(spark, tables_dir)
    pairs = visits_with_later_leads(t.sessions.select("visitor_id", "visit_date", "medium"),
                                    t.leads, ["lead_id", "created_at"])
    # Sorted by the full time first: a day's rows then spread over several sort tasks.
    return (pairs.orderBy(F.col("visit_date").asc_nulls_last(), "visitor_id", "lead_id")
            .select(F.to_date("visit_date").cast("string").alias("visit_date"),
                    F.col("medium").alias("utm_medium"), "lead_id"))


def unattributed_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads no visit of their visitor precedes, with the reason."""
    t = load_tables(spark, tables_dir)
    return attribution.unattributed_leads(t.sessions, t.leads)


# --- touches ----------------------------------------------------------------

def last_paid_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's latest paid visit."""
    return attribution.last_paid_visit(load_tables(spark, tables_dir).sessions, RULES)


def first_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's earliest visit of any kind."""
    return first_visit_op(load_tables(spark, tables_dir).sessions)


def first_touch_won_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First visit with every later won lead and the whole days between."""
    t = load_tables(spark, tables_dir)
    return lifetime.first_touch_won_pairs(t.sessions, t.leads, RULES)


def first_touch_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first-visit medium: mean days to a won lead, mean amount and product."""
    t = load_tables(spark, tables_dir)
    return lifetime.first_touch_lifetime(
        lifetime.first_touch_won_pairs(t.sessions, t.leads, RULES))


def first_to_last_touch_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days from a visitor's first visit to their last paid click, per first medium."""
    return lifetime.first_to_last_touch_days(load_tables(spark, tables_dir).sessions, RULES)


def first_vs_last_touch_by_medium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won leads per medium credited by first visit against last paid click."""
    t = load_tables(spark, tables_dir)
    first_pairs = lifetime.first_touch_won_pairs(t.sessions, t.leads, RULES)
    last_won = credit_leads(lifetime.won_leads(t.leads, RULES),
                            attribution.last_paid_visit(t.sessions, RULES))
    return lifetime.first_vs_last_touch(first_pairs, last_won)


# --- last paid click --------------------------------------------------------

def _mart(spark: SparkSession, tables_dir: str, sources=None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return attribution.last_paid_click(t.sessions, t.leads, RULES, sources)


def last_paid_click_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribution table, written as a table."""
    return publish(spark, _mart(spark, tables_dir), "last_paid_click_mart")


def last_paid_click_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten attributed visitors with the largest lead amounts."""
    return attribution.top_by_amount(_mart(spark, tables_dir), 10)


def last_paid_click_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-ten report saved as a CSV extract and read back."""
    from adtrail.sources.csv_export import export_and_verify
    from adtrail.sources.outputs import output_root
    from adtrail.session import new_run_id

    report = publish(spark, attribution.top_by_amount(_mart(spark, tables_dir), 10),
                     "last_paid_click_top10")
    ordered = attribution.top_by_amount(report, None)
    path = f"{output_root(spark)}/last_paid_click_csv/run={new_run_id()}"
    return export_and_verify(spark, ordered.coalesce(1), path)


def multi_lead_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors whose credited click is followed by two or more leads."""
    t = load_tables(spark, tables_dir)
    return attribution.multi_lead_visitors(t.sessions, t.leads, RULES)


# --- closing time -----------------------------------------------------------

def _credited(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return attribution.credited_purchases(t.sessions, t.leads, RULES)


def lead_close_p90(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days within which 90% of credited purchase leads arrive."""
    return closing.close_days_percentile(_credited(spark, tables_dir), 0.9)


def lead_close_p90_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 90% closing time per UTM triple of the credited click."""
    return closing.close_days_percentile(_credited(spark, tables_dir), 0.9, UTM)


def lead_close_p90_by_medium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 90% closing time per medium of the credited click."""
    return closing.close_days_percentile(_credited(spark, tables_dir), 0.9, ["utm_medium"])


def lead_close_p90_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 90% closing time per ad source of the credited click."""
    return closing.close_days_percentile(_credited(spark, tables_dir), 0.9, ["utm_source"])


def approx_lead_close_p90(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based 90% closing time per UTM triple."""
    return closing.approx_close_days_percentile(_credited(spark, tables_dir), 0.9, UTM)


def lead_close_days_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited purchase leads per whole day count, with cumulative share."""
    return closing.close_days_histogram(_credited(spark, tables_dir))


# --- spend ------------------------------------------------------------------

def daily_spend_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per platform, campaign day and UTM triple."""
    t = load_tables(spark, tables_dir)
    return spend_ops.platform_daily_spend(t.vk_ads, t.ya_ads)


def ad_spend_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export's campaign-day totals, concatenated."""
    t = load_tables(spark, tables_dir)
    return spend_ops.ad_spend_union(t.vk_ads, t.ya_ads)


def ad_spend_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One spend total per campaign day and UTM triple across both exports."""
    t = load_tables(spark, tables_dir)
    return spend_ops.ad_spend_once(t.vk_ads, t.ya_ads)


def spend_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per platform, source and medium."""
    t = load_tables(spark, tables_dir)
    return spend_ops.spend_by_channel(t.vk_ads, t.ya_ads)


def spend_without_attributed_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend keys no credited visit can receive."""
    t = load_tables(spark, tables_dir)
    return campaigns.spend_without_visitors(
        spend_ops.ad_spend_once(t.vk_ads, t.ya_ads),
        attribution.last_paid_visit(t.sessions, RULES))


def campaign_spend_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign and day: spend, spend to date and its share of the campaign total."""
    from adtrail.plans.pacing import campaign_spend_pacing as pacing

    t = load_tables(spark, tables_dir)
    return pacing(t.vk_ads, t.ya_ads)


def campaign_spend_share_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's share of the week's spend over all campaigns."""
    from adtrail.plans.pacing import campaign_spend_share_by_week as share

    t = load_tables(spark, tables_dir)
    return share(t.vk_ads, t.ya_ads)


def attributed_revenue_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited purchases and revenue per month, week of month and medium."""
    from adtrail.plans.pacing import attributed_revenue_by_week as weekly

    return weekly(_mart(spark, tables_dir), RULES)


def campaign_budget_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign-days spending more than twice the campaign's median daily spend."""
    from adtrail.plans.monitoring import campaign_budget_alerts as alerts

    t = load_tables(spark, tables_dir)
    return alerts(t.vk_ads, t.ya_ads)


def lead_response_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pipeline status: credited leads and whole days from the credited click."""
    from adtrail.plans.monitoring import lead_response_by_status as by_status

    t = load_tables(spark, tables_dir)
    return by_status(attribution.credited_leads(t.sessions, t.leads, RULES))


# --- campaign performance ---------------------------------------------------

def _full(spark: SparkSession, tables_dir: str, sources=None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    mart = attribution.last_paid_click(t.sessions, t.leads, RULES, sources)
    return campaigns.campaign_performance(mart, spend_ops.ad_spend_union(t.vk_ads, t.ya_ads),
                                          RULES)


def _once(spark: SparkSession, tables_dir: str, sources=None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    mart = attribution.last_paid_click(t.sessions, t.leads, RULES, sources)
    return campaigns.campaign_performance_cost_once(
        mart, spend_ops.ad_spend_once(t.vk_ads, t.ya_ads), RULES)


def campaign_performance_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign-day metrics with spend repeated per visitor, written as a table."""
    return publish(spark, _full(spark, tables_dir), "campaign_performance_full")


def campaign_performance_top15(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen highest-revenue campaign-days of the repeated-spend report."""
    return campaigns.top_revenue(_full(spark, tables_dir), 15)


def campaign_performance_cost_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign-day metrics with spend counted once, written as a table."""
    return publish(spark, _once(spark, tables_dir), "campaign_performance_cost_once")


def campaign_performance_cost_once_top15(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen highest-revenue campaign-days with spend counted once."""
    return campaigns.top_revenue(_once(spark, tables_dir), 15)


def platform_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated-spend metrics choosing the latest paid visit among platform visits."""
    return campaigns.platform_order(_full(spark, tables_dir, RULES.platform_sources))


def platform_performance_cost_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-once metrics over platform visits only."""
    return _once(spark, tables_dir, RULES.platform_sources)


def attributed_visitors_without_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign-day groups whose key has no spend row."""
    t = load_tables(spark, tables_dir)
    mart = attribution.last_paid_click(t.sessions, t.leads, RULES)
    return campaigns.groups_without_spend(mart, spend_ops.ad_spend_once(t.vk_ads, t.ya_ads),
                                          RULES)


# --- unit economics ---------------------------------------------------------

def unit_economics_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cpu, cpl, cppu and roi per ad source."""
    return economics.unit_economics(platform_performance_cost_once(spark, tables_dir),
                                    ["utm_source"])


def unit_economics_by_medium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cpu, cpl, cppu and roi per medium."""
    return economics.unit_economics(platform_performance_cost_once(spark, tables_dir),
                                    ["utm_medium"])


def unit_economics_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cpu, cpl, cppu and roi per UTM triple."""
    return economics.unit_economics(platform_performance_cost_once(spark, tables_dir), UTM)


def unit_economics_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cpu, cpl, cppu and roi per visit day."""
    return economics.unit_economics(platform_performance_cost_once(spark, tables_dir),
                                    ["visit_date"])


# --- funnels and channels ---------------------------------------------------

def daily_channel_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per visit day and medium with calendar labels."""
    t = load_tables(spark, tables_dir)
    return funnel.daily_channel_funnel(t.sessions, t.leads)


def weekly_channel_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per month, week of month and medium."""
    t = load_tables(spark, tables_dir)
    return funnel.weekly_channel_funnel(t.sessions, t.leads)


def overall_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lcr and lc over non-organic traffic."""
    t = load_tables(spark, tables_dir)
    return funnel.overall_conversion(t.sessions, t.leads, RULES.organic_medium)


def channel_cost_revenue_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per medium, spend and revenue as the undated ad joins multiply them."""
    t = load_tables(spark, tables_dir)
    return channels.channel_cost_revenue_fanout(t.sessions, t.leads, t.vk_ads, t.ya_ads)


def channel_cost_revenue_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per medium, spend counted once and purchase revenue by last paid click."""
    t = load_tables(spark, tables_dir)
    mart = attribution.last_paid_click(t.sessions, t.leads, RULES)
    return channels.channel_cost_revenue_once(mart, t.vk_ads, t.ya_ads, RULES)


def daily_cost_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, all spend beside purchase revenue credited to that day's clicks."""
    t = load_tables(spark, tables_dir)
    return channels.daily_cost_revenue(
        t.vk_ads, t.ya_ads, attribution.credited_purchases(t.sessions, t.leads, RULES))


def campaign_payback_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each week's credited clicks in the weeks after them, beside that week's spend."""
    return revision.campaign_payback_by_week(*load_tables(spark, tables_dir), RULES)


def attribution_restatement_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's credited visitors, purchases and revenue as reported on every later day."""
    t = load_tables(spark, tables_dir)
    return revision.attribution_restatement_by_day(t.sessions, t.leads, RULES)


def multi_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases shared among all paid clicks before them, evenly and by recency."""
    t = load_tables(spark, tables_dir)
    return revision.multi_touch_attribution(t.sessions, t.leads, RULES)


def conversion_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per sequence of mediums that led to them."""
    t = load_tables(spark, tables_dir)
    return journeys.conversion_paths(t.sessions, t.leads, RULES)


def channel_removal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per medium, the share of sales that would be lost without it."""
    t = load_tables(spark, tables_dir)
    return journeys.channel_removal_effect(t.sessions, t.leads, RULES)


def channel_coalition_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers divided among the paid mediums by what each adds to the others."""
    t = load_tables(spark, tables_dir)
    return journeys.channel_coalition_credit(t.sessions, t.leads, RULES)


def channel_audience_overlap(spark: SparkSession, tables_dir: str,
                             periods: audiences.Periods = audiences.JUNE_HALVES) -> DataFrame:
    """Visitors that each pair of mediums shares per period, from stored daily audience summaries."""
    daily = publish(spark, audiences.daily_audiences(load_tables(spark, tables_dir).sessions), "daily_audiences")
    return audiences.channel_audience_overlap(daily, periods)


def purchase_survival_by_medium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of visitors without a purchase after each number of days, per first medium."""
    t = load_tables(spark, tables_dir)
    return audiences.purchase_survival_by_medium(t.sessions, t.leads, RULES)


def lead_propensity_scores(spark: SparkSession, tables_dir: str,
                           cutoff: datetime = datetime(2023, 6, 16)) -> DataFrame:
    """Known visitors scored by their chance to leave a lead in the two weeks from ``cutoff``."""
    t = load_tables(spark, tables_dir)
    return audiences.lead_propensity_scores(t.sessions, t.leads, cutoff, rules=RULES)


def campaign_spend_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which each campaign's spend kept one level."""
    t = load_tables(spark, tables_dir)
    return spend_levels.campaign_spend_change_points(t.vk_ads, t.ya_ads)


def invalid_click_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend to reclaim for clicks of automated visitors, which are written as evidence."""
    t = load_tables(spark, tables_dir)
    evidence = publish(spark, refunds.automated_clicks(t.sessions, rules=RULES), "automated_clicks")
    return refunds.invalid_click_refunds(t.sessions, evidence, t.vk_ads, t.ya_ads, RULES)


def campaign_purchase_forecast(spark: SparkSession, tables_dir: str,
                               cutoff: datetime = datetime(2023, 7, 1)) -> DataFrame:
    """Purchases that each day's clicks will have brought in the end, as expected at ``cutoff``."""
    t = load_tables(spark, tables_dir)
    return forecast.campaign_purchase_forecast(t.sessions, t.leads, cutoff, RULES)


def attribution_change_feed(spark: SparkSession, tables_dir: str, log: str | None = None) -> DataFrame:
    """Every change of a visitor's credited click or purchases, appended to the log in the folder ``log``.

    Without ``log`` a new one is begun.
    """
    from adtrail.session import new_run_id
    from adtrail.sources.outputs import output_root

    t = load_tables(spark, tables_dir)
    log = log or f"{output_root(spark)}/attribution_changes/log={new_run_id()}"
    return change_feed.append_changes(spark, log, t.sessions, t.leads, rules=RULES)


def requested_campaign_reports(spark: SparkSession, tables_dir: str,
                               requests=requests_plan.STANDARD_REQUESTS) -> DataFrame:
    """Campaign-day performance for requests with their own mediums, sources and row limit."""
    return requests_plan.requested_campaign_reports(load_tables(spark, tables_dir), requests, RULES)


# --- traffic ----------------------------------------------------------------

def daily_traffic_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, visitors, campaigns and the paid flag per day, source and medium."""
    return traffic.daily_traffic_by_source(load_tables(spark, tables_dir).sessions, RULES)


def paid_visit_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days between a visitor's consecutive paid visits, per medium."""
    return traffic.paid_visit_gap_days(load_tables(spark, tables_dir).sessions, RULES)


def approx_daily_channel_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct visitors per day and medium."""
    return traffic.approx_daily_channel_visitors(load_tables(spark, tables_dir).sessions)


# --- data quality -----------------------------------------------------------

def marketing_tables_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts per table and check, written as a table."""
    t = load_tables(spark, tables_dir)
    return publish(spark, quality.quality_report(*t), "marketing_tables_quality_report")


# --- landing and refresh ----------------------------------------------------

def ingest_marketing_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the four raw tables as typed tables and report their row counts."""
    from adtrail.plans.refresh import ingest
    from adtrail.sources.outputs import output_root

    _, counts = ingest(spark, tables_dir, output_root(spark))
    return counts


def marketing_reports_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every attribution and dashboard report from one snapshot of the raw tables."""
    from adtrail.plans.refresh import ingest, refresh_reports
    from adtrail.sources.outputs import output_root

    root = output_root(spark)
    snapshot, _ = ingest(spark, tables_dir, root)
    return refresh_reports(spark, snapshot, root)


def clean_visits_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits with repaired labels, written as a table; unusable rows go to a table of their own."""
    from adtrail.plans.cleaning import clean_visits, unusable_visits

    sessions = load_tables(spark, tables_dir).sessions
    publish(spark, unusable_visits(sessions), "unusable_visits")
    return publish(spark, clean_visits(sessions), "clean_visits")


def published_reports_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh all reports, read them back and compare their totals; written as a table."""
    from adtrail.plans.reconciliation import reconcile_reports
    from adtrail.sources.outputs import read_current

    marketing_reports_refresh(spark, tables_dir).collect()
    published = [read_current(spark, f"reports/{name}") for name in (
        "last_paid_click_mart", "campaign_performance_cost_once", "channel_cost_revenue_once")]
    t = load_tables(spark, tables_dir)
    return publish(spark, reconcile_reports(*published, t.vk_ads, t.ya_ads, RULES),
                   "published_reports_reconciliation")


# --- streams ------------------------------------------------------------------

def _stream_root(spark: SparkSession, name: str) -> str:
    from adtrail.session import new_run_id
    from adtrail.sources.outputs import output_root
    return f"{output_root(spark)}/streams/{name}/run={new_run_id()}"


def streaming_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend totals per platform and campaign-day key, from the ad tables read as streams."""
    from adtrail.sources.tables import table_path
    from adtrail.streaming import streams

    root = _stream_root(spark, "daily_spend")
    streams.start_daily_spend(spark, table_path(tables_dir, "vk_ads"),
                              table_path(tables_dir, "ya_ads"), root).awaitTermination()
    return streams.daily_spend_table(spark, root)


def streaming_channel_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct visitors per day, source and medium, from visits read as a stream."""
    from adtrail.sources.tables import table_path
    from adtrail.streaming import streams

    root = _stream_root(spark, "channel_traffic")
    streams.start_channel_traffic(spark, table_path(tables_dir, "sessions"),
                                  root).awaitTermination()
    return streams.channel_traffic_table(spark, root)


def streaming_last_paid_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribution table kept from visits and leads read as streams."""
    from adtrail.sources.tables import table_path
    from adtrail.streaming import streams

    root = _stream_root(spark, "last_paid_click")
    streams.start_last_paid_click(spark, table_path(tables_dir, "sessions"),
                                  table_path(tables_dir, "leads"), root).awaitTermination()
    return streams.last_paid_click_table(spark, root)


def streaming_campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign-day performance, spend counted once, from all four tables read as streams."""
    from adtrail.sources.tables import TABLE_NAMES, table_path
    from adtrail.streaming import streams

    root = _stream_root(spark, "campaign_performance")
    paths = {n: table_path(tables_dir, n) for n in TABLE_NAMES}
    streams.start_campaign_performance(spark, paths, root).awaitTermination()
    return streams.campaign_performance_table(spark, root)
