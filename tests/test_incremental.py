"""Merging batches into the stored attribution table and campaign report."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adtrail.operators.spend import ad_spend_once
from adtrail.plans import attribution, campaigns
from adtrail.plans.incremental import AttributionStore
from adtrail.sources.versioned import VersionedStore
from tests.builders import small_tables
from tests.compare import assert_same_rows


def split_by_day(df, time_col, cut):
    """Rows on or after ``cut`` first, then the older ones (and undated ones)."""
    late = df.where(F.col(time_col) >= F.lit(cut))
    early = df.where(~(F.col(time_col) >= F.lit(cut)) | F.col(time_col).isNull())
    return late, early


def expected(tables):
    mart = attribution.last_paid_click(tables.sessions, tables.leads)
    report = campaigns.campaign_performance_cost_once(
        mart, ad_spend_once(tables.vk_ads, tables.ya_ads))
    return mart, report


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_batches_in_any_order_give_the_batch_result(spark):
    t = small_tables(spark)
    store = AttributionStore(spark, tempfile.mkdtemp(prefix="adtrail-inc-"), buckets=4)
    s_late, s_early = split_by_day(t.sessions, "visit_date", "2023-06-03")
    l_late, l_early = split_by_day(t.leads, "created_at", "2023-06-04")
    v_late, v_early = split_by_day(t.vk_ads, "campaign_date", "2023-06-04")
    assert store.apply("newer", s_late, l_late, v_late, None)
    assert store.apply("older", s_early, l_early, v_early, t.ya_ads)
    assert not store.apply("older", s_early, l_early, v_early, t.ya_ads)  # already applied
    store.apply("visits again", t.sessions, None)                          # repeats only
    mart, report = expected(t)
    assert_same_rows(rows(store.mart().select(*mart.columns)), rows(mart))
    assert_same_rows(rows(store.report().select(*report.columns)), rows(report))


def test_a_later_click_moves_the_visitor_and_empties_the_old_day(spark):
    t = small_tables(spark)
    store = AttributionStore(spark, tempfile.mkdtemp(prefix="adtrail-inc-"), buckets=4)
    first = t.sessions.where(F.col("visitor_id") == "e")
    store.apply("one", first, None)
    assert {r.visit_date for r in store.report().collect()} == {"2023-06-10"}
    # Made-up later paid click for e on another day and campaign.
    later = spark.createDataFrame(
        [("e", "2023-06-20 10:00:00", "vk", "cpc", "autumn")],
        "visitor_id string, visit_date string, source string, medium string, campaign string"
    ).withColumn("visit_date", F.to_timestamp_ntz("visit_date"))
    store.apply("two", later, None)
    got = store.report().collect()
    assert [(r.visit_date, r.utm_campaign, r.visitors_count) for r in got] == [
        ("2023-06-20", "autumn", 1)]


def test_a_failed_merge_can_be_repeated(spark, monkeypatch):
    t = small_tables(spark)
    store = AttributionStore(spark, tempfile.mkdtemp(prefix="adtrail-inc-"), buckets=4)
    store.apply("base", t.sessions.where(F.col("visitor_id") == "a"), None)

    def broken_commit(self, batch, staged):
        raise OSError("lost the executor before the commit")

    with monkeypatch.context() as m:
        m.setattr(VersionedStore, "commit", broken_commit)
        with pytest.raises(OSError):
            store.apply("all", t.sessions, t.leads, t.vk_ads, t.ya_ads)
    # Nothing of the failed attempt is visible.
    assert {r.visitor_id for r in store.mart().collect()} == {"a"}
    assert store.apply("all", t.sessions, t.leads, t.vk_ads, t.ya_ads)
    mart, report = expected(t)
    assert_same_rows(rows(store.mart().select(*mart.columns)), rows(mart))
    assert_same_rows(rows(store.report().select(*report.columns)), rows(report))


def test_snapshot_commits_keep_the_same_view(spark):
    t = small_tables(spark)
    root = tempfile.mkdtemp(prefix="adtrail-inc-")
    store = AttributionStore(spark, root, buckets=2)
    store.store.snapshot_every = 2
    for i, visitor in enumerate(["a", "c", "d", "e"]):
        store.apply(f"b{i}", t.sessions.where(F.col("visitor_id") == visitor),
                    t.leads.where(F.col("visitor_id") == visitor))
    fresh = AttributionStore(spark, root, buckets=2)
    assert any(c.get("snapshot") for c in fresh.store.commits())
    want = attribution.last_paid_click(
        t.sessions.where(F.col("visitor_id").isin("a", "c", "d", "e")),
        t.leads.where(F.col("visitor_id").isin("a", "c", "d", "e")))
    assert_same_rows(rows(fresh.mart().select(*want.columns)), rows(want))
    assert fresh.store.committed_batches() == {"b0", "b1", "b2", "b3"}


def test_repeats_rewrite_no_day_of_the_mart(spark):
    t = small_tables(spark)
    store = AttributionStore(spark, tempfile.mkdtemp(prefix="adtrail-inc-"), buckets=4)
    store.apply("all", *t)
    store.apply("again", t.sessions, t.leads)
    assert store.store.commits()[-1]["tables"]["mart"]["replaces"] == []
    assert_same_rows(rows(store.mart()), rows(expected(t)[0]))


def test_repeats_rewrite_no_day_of_the_report(spark):
    t = small_tables(spark)
    store = AttributionStore(spark, tempfile.mkdtemp(prefix="adtrail-inc-"), buckets=4)
    store.apply("all", *t)
    store.apply("again", t.sessions, t.leads)
    assert store.store.commits()[-1]["tables"]["report"]["replaces"] == []
    assert_same_rows(rows(store.report()), rows(expected(t)[1]))


def test_a_batch_of_visits_and_leads_writes_nothing_but_the_stored_tables(spark):
    t = small_tables(spark)
    root = tempfile.mkdtemp(prefix="adtrail-inc-")
    store = AttributionStore(spark, root, buckets=4)
    store.apply("visits", t.sessions, None)
    store.apply("leads", None, t.leads)
    assert sorted(os.listdir(root)) == ["_commits", "data"]
    assert_same_rows(rows(store.mart()), rows(expected(t)[0]))


def test_days_are_rewritten_with_the_visitors_of_untouched_buckets(spark):
    """Made-up visitors, all credited on one day, of whom the second batch brings one."""
    store = AttributionStore(spark, tempfile.mkdtemp(prefix="adtrail-inc-"), buckets=8)
    visits = spark.createDataFrame(
        [(f"v{i}", "2023-06-10 09:00:00", "vk", "cpc", "spring") for i in range(20)],
        "visitor_id string, visit_date string, source string, medium string, campaign string"
    ).withColumn("visit_date", F.to_timestamp_ntz("visit_date"))
    store.apply("all", visits)
    store.apply("one later", visits.where("visitor_id = 'v3'").withColumn("visit_date", F.expr("visit_date + interval 1 hour")))
    assert len(store.store.commits()[-1]["tables"]["visitors"]["replaces"]) == 1
    assert sorted((r.visitor_id, r.visit_date.hour) for r in store.mart().collect()) == sorted((f"v{i}", 10 if i == 3 else 9) for i in range(20))
    assert [r.visitors_count for r in store.report().collect()] == [20]
