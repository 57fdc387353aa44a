"""Landing the raw tables and rebuilding every report from one snapshot.

``ingest`` reads the four raw tables with their declared types (a missing
column or a value that does not cast fails the job) and writes each as a typed
Parquet table. ``refresh_reports`` first writes the snapshot's defect counts,
then builds each report from those written tables, so all of them see the same
snapshot even while new raw files arrive, and writes each report to its own
folder as a new run.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.config import DEFAULT_RULES
from adtrail.operators.spend import ad_spend_once, ad_spend_union
from adtrail.operators.touch import visits_with_later_leads
from adtrail.plans import attribution, campaigns, channels, closing, economics, funnel
from adtrail.plans import lifetime, quality
from adtrail.sources.outputs import retire_earlier_runs, write_run
from adtrail.sources.tables import TABLE_NAMES, MarketingTables, load_tables

R = DEFAULT_RULES


class Snapshot(NamedTuple):
    """The landed tables, and the attribution tables that several reports are built from."""

    tables: MarketingTables
    mart: DataFrame
    platform_mart: DataFrame

    def full(self, mart: DataFrame) -> DataFrame:
        return campaigns.campaign_performance(
            mart, ad_spend_union(self.tables.vk_ads, self.tables.ya_ads), R)

    def once(self, mart: DataFrame) -> DataFrame:
        return campaigns.campaign_performance_cost_once(
            mart, ad_spend_once(self.tables.vk_ads, self.tables.ya_ads), R)


def _timeline(s: Snapshot) -> DataFrame:
    pairs = visits_with_later_leads(
        s.tables.sessions.select("visitor_id", "visit_date", "medium"),
        s.tables.leads, ["lead_id", "created_at"])
    return pairs.select(F.to_date("visit_date").cast("string").alias("visit_date"),
                        F.col("medium").alias("utm_medium"), "lead_id")


# The reports a refresh builds once the attribution table is written.
REFRESH_REPORTS: dict[str, Callable[[Snapshot], DataFrame]] = {
    "last_paid_click_top10": lambda s: attribution.top_by_amount(s.mart, 10),
    "campaign_performance_full": lambda s: s.full(s.mart),
    "campaign_performance_top15": lambda s: campaigns.top_revenue(s.full(s.mart), 15),
    "campaign_performance_cost_once": lambda s: s.once(s.mart),
    "platform_performance": lambda s: s.full(s.platform_mart),
    "platform_performance_cost_once": lambda s: s.once(s.platform_mart),
    "daily_channel_funnel": lambda s: funnel.daily_channel_funnel(
        s.tables.sessions, s.tables.leads),
    "overall_conversion": lambda s: funnel.overall_conversion(
        s.tables.sessions, s.tables.leads, R.organic_medium),
    "channel_cost_revenue_fanout": lambda s: channels.channel_cost_revenue_fanout(*s.tables),
    "channel_cost_revenue_once": lambda s: channels.channel_cost_revenue_once(
        s.mart, s.tables.vk_ads, s.tables.ya_ads, R),
    "first_touch_lifetime": lambda s: lifetime.first_touch_lifetime(
        lifetime.first_touch_won_pairs(s.tables.sessions, s.tables.leads, R)),
    "visit_lead_timeline": _timeline,
    "unit_economics_by_source": lambda s: economics.unit_economics(
        s.once(s.platform_mart), ["utm_source"]),
    "lead_close_p90": lambda s: closing.close_days_percentile(
        attribution.credited_purchases(s.tables.sessions, s.tables.leads, R), 0.9),
}


def _counts(spark: SparkSession, written: dict[str, str], label: str,
            count_col: str) -> DataFrame:
    parts = [spark.read.parquet(path).groupBy().count()
             .select(F.lit(name).alias(label), F.col("count").alias(count_col))
             for name, path in written.items()]
    return reduce(DataFrame.unionByName, parts)


def _write_all(frames: dict[str, DataFrame], folder: str, parallel: int) -> dict[str, str]:
    """Write each DataFrame to ``folder/<name>``; independent writes run as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write_run, df, f"{folder}/{name}")
                   for name, df in frames.items()}
        written = {name: f.result() for name, f in futures.items()}
    for path in written.values():
        retire_earlier_runs(next(iter(frames.values())).sparkSession, path)
    return written


def ingest(spark: SparkSession, tables_dir: str, root: str,
           parallel: int = 4) -> tuple[MarketingTables, DataFrame]:
    """Write the typed raw tables under ``root/tables``; return them and their row counts."""
    raw = load_tables(spark, tables_dir)
    written = _write_all(dict(zip(TABLE_NAMES, raw)), f"{root}/tables", parallel)
    snapshot = MarketingTables(*(spark.read.parquet(written[n]) for n in TABLE_NAMES))
    return snapshot, _counts(spark, written, "table_name", "row_count")


def refresh_reports(spark: SparkSession, snapshot: MarketingTables, root: str,
                    parallel: int = 4) -> DataFrame:
    """Write every report of ``REFRESH_REPORTS`` under ``root/reports``; return row counts.

    The reports are independent Spark jobs over the same snapshot, so up to
    ``parallel`` of them are submitted at once and share the cluster.
    """
    # Defect counts of the snapshot come first, so they are on record before
    # any report built from it.
    write_run(quality.quality_report(*snapshot), f"{root}/quality/marketing_tables_quality_report")
    mart, platform_mart = (
        attribution.last_paid_click(snapshot.sessions, snapshot.leads, R, sources)
        for sources in (None, R.platform_sources))
    # Both versions of the attribution table are computed once; the other reports read them.
    written = _write_all({"last_paid_click_mart": mart}, f"{root}/reports", parallel)
    platform = _write_all({"platform_mart": platform_mart}, f"{root}/work", parallel)
    ready = Snapshot(snapshot, spark.read.parquet(written["last_paid_click_mart"]),
                     spark.read.parquet(platform["platform_mart"]))
    frames = {name: build(ready) for name, build in REFRESH_REPORTS.items()}
    written |= _write_all(frames, f"{root}/reports", parallel)
    return _counts(spark, written, "report", "row_count")
