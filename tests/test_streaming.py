"""Streams stopped and restarted over files that arrive late, out of order and repeated."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from adtrail.operators.spend import ad_spend_once, platform_daily_spend
from adtrail.plans import attribution, campaigns
from adtrail.streaming import streams
from tests.builders import small_tables
from tests.compare import assert_same_rows


def land(df, folder, name):
    """Write ``df`` as one more Parquet file in ``folder`` (a new arrival)."""
    df.coalesce(1).write.parquet(os.path.join(folder, "_landing", name))
    src = os.path.join(folder, "_landing", name)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src, f), os.path.join(folder, f"{name}-{f}"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def make_sources(base, names):
    paths = {}
    for n in names:
        paths[n] = os.path.join(base, n)
        os.makedirs(paths[n])
    return paths


def test_last_paid_click_stream_survives_a_restart(spark):
    t = small_tables(spark)
    base = tempfile.mkdtemp(prefix="adtrail-stream-")
    src = make_sources(base, ["sessions", "leads"])
    root = os.path.join(base, "out")
    late = F.col("visit_date") >= F.lit("2023-06-04")
    land(t.sessions.where(late), src["sessions"], "s1")
    land(t.leads, src["leads"], "l1")
    streams.start_last_paid_click(spark, src["sessions"], src["leads"], root,
                                  buckets=4).awaitTermination()
    # Older visits arrive after the restart, plus a repeat of the first file.
    land(t.sessions.where(~late | F.col("visit_date").isNull()), src["sessions"], "s2")
    land(t.sessions.where(late), src["sessions"], "s3")
    streams.start_last_paid_click(spark, src["sessions"], src["leads"], root,
                                  buckets=4).awaitTermination()
    got = streams.last_paid_click_table(spark, root)
    want = attribution.last_paid_click(t.sessions, t.leads)
    assert_same_rows(rows(got.select(*want.columns)), rows(want))


def test_daily_spend_stream_accepts_late_days(spark):
    t = small_tables(spark)
    base = tempfile.mkdtemp(prefix="adtrail-stream-")
    src = make_sources(base, ["vk", "ya"])
    root = os.path.join(base, "out")
    land(t.vk_ads.where(F.col("campaign_date") >= "2023-06-04"), src["vk"], "v1")
    land(t.ya_ads, src["ya"], "y1")
    streams.start_daily_spend(spark, src["vk"], src["ya"], root).awaitTermination()
    land(t.vk_ads.where(F.col("campaign_date") < "2023-06-04"), src["vk"], "v2")
    streams.start_daily_spend(spark, src["vk"], src["ya"], root).awaitTermination()
    got = streams.daily_spend_table(spark, root)
    want = platform_daily_spend(t.vk_ads, t.ya_ads).withColumnRenamed("total_cost", "spent")
    assert_same_rows(rows(got.select(*want.columns)), rows(want))


def test_campaign_stream_revises_moved_visitors(spark):
    t = small_tables(spark)
    base = tempfile.mkdtemp(prefix="adtrail-stream-")
    src = make_sources(base, ["sessions", "leads", "vk_ads", "ya_ads"])
    root = os.path.join(base, "out")
    early = F.col("visit_date") < F.lit("2023-06-03")
    land(t.sessions.where(early), src["sessions"], "s1")
    land(t.vk_ads, src["vk_ads"], "v1")
    q = streams.start_campaign_performance(spark, src, root)
    q.awaitTermination()
    land(t.sessions.where(~early | F.col("visit_date").isNull()), src["sessions"], "s2")
    land(t.leads, src["leads"], "l1")
    land(t.ya_ads, src["ya_ads"], "y1")
    streams.start_campaign_performance(spark, src, root).awaitTermination()
    got = streams.campaign_performance_table(spark, root)
    mart = attribution.last_paid_click(t.sessions, t.leads)
    want = campaigns.campaign_performance_cost_once(mart, ad_spend_once(t.vk_ads, t.ya_ads))
    assert_same_rows(rows(got.select(*want.columns)), rows(want))


def test_a_replayed_micro_batch_is_not_counted_twice(spark):
    t = small_tables(spark)
    base = tempfile.mkdtemp(prefix="adtrail-stream-")
    from adtrail.sources.versioned import VersionedStore
    store = VersionedStore(spark, os.path.join(base, "out"))
    sink = streams.upsert_sink(store, "spend", ["platform", "campaign_date", "utm_source",
                                                "utm_medium", "utm_campaign"],
                               lambda: F.col("campaign_date").cast("string"),
                               streams.SPEND_STREAM_SCHEMA, "replay")
    batch = platform_daily_spend(t.vk_ads, t.ya_ads).withColumnRenamed("total_cost", "spent")
    sink(batch, 0)
    sink(batch, 0)
    got = store.read("spend", streams.SPEND_STREAM_SCHEMA)
    assert_same_rows(rows(got.select(*batch.columns)), rows(batch))


def test_channel_traffic_stream_counts_late_visits_once(spark):
    t = small_tables(spark)
    base = tempfile.mkdtemp(prefix="adtrail-stream-")
    src = make_sources(base, ["sessions"])
    root = os.path.join(base, "out")
    recent = F.col("visit_date") >= F.lit("2023-06-04")
    land(t.sessions.where(recent), src["sessions"], "s1")
    streams.start_channel_traffic(spark, src["sessions"], root).awaitTermination()
    land(t.sessions.where(~recent | F.col("visit_date").isNull()), src["sessions"], "s2")
    streams.start_channel_traffic(spark, src["sessions"], root).awaitTermination()
    # A restart with no new files changes nothing.
    streams.start_channel_traffic(spark, src["sessions"], root).awaitTermination()
    got = streams.channel_traffic_table(spark, root)
    want = (t.sessions.groupBy(F.to_date("visit_date").cast("string").alias("visit_date"),
                               "source", "medium")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("visitor_id").alias("visitors")))
    assert_same_rows(rows(got.select(*want.columns)), rows(want))
