"""Sketch-based reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adtrail import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_visitors_within_five_percent(spark, dataset):
    folder = data_dir(dataset)
    approx = jobs.approx_daily_channel_visitors(spark, folder)
    sessions = spark.read.parquet(f"{folder}/sessions.parquet")
    exact = sessions.groupBy(F.to_date("visit_date").cast("string").alias("visit_date"),
                             F.col("medium").alias("utm_medium")).agg(
        F.count_distinct("visitor_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = approx.join(exact, [approx["visit_date"].eqNullSafe(exact["visit_date"]),
                                 approx["utm_medium"].eqNullSafe(exact["utm_medium"])])
    rows = joined.select("visitors", "exact", "visits", "n").collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert r.visits == r.n
        if r.exact == 0:
            assert r.visitors == 0
        else:
            assert abs(r.visitors - r.exact) <= 0.05 * r.exact


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_p90_rank_is_close(spark, dataset):
    folder = data_dir(dataset)
    approx = {(r.utm_source, r.utm_medium, r.utm_campaign): r
              for r in jobs.approx_lead_close_p90(spark, folder).collect()}
    from adtrail.plans.attribution import credited_purchases
    from adtrail.sources.tables import load_tables
    t = load_tables(spark, folder)
    days = (credited_purchases(t.sessions, t.leads)
            .groupBy("utm_source", "utm_medium", "utm_campaign")
            .agg(F.sort_array(F.collect_list("days")).alias("d")).collect())
    assert len(days) == len(approx)
    for r in days:
        got = approx[(r.utm_source, r.utm_medium, r.utm_campaign)]
        n = len(r.d)
        assert got.n_leads == n
        target = math.ceil(0.9 * n)
        ranks = [i + 1 for i, v in enumerate(r.d) if v == got.days_p90]
        assert any(abs(k - target) <= 0.01 * n for k in ranks), (got.days_p90, r.d)
