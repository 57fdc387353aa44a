"""Properties that hold for any input: non-paid traffic, partitioning and spend totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adtrail.operators.spend import ad_spend_once
from adtrail.plans import attribution
from adtrail.sources.tables import load_tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return load_tables(spark, data_dir("odd"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_non_paid_visits_do_not_change_the_attribution(odd):
    mart = attribution.last_paid_click(odd.sessions, odd.leads)
    # Made-up organic and mis-labelled visits late in the period for existing visitors.
    extra = (odd.sessions.where(F.col("visitor_id").isNotNull()).limit(200)
             .withColumn("visit_date", F.col("visit_date") + F.expr("INTERVAL 30 DAYS"))
             .withColumn("medium", F.lit("organic")))
    noisy = odd.sessions.unionByName(extra).unionByName(
        extra.withColumn("medium", F.lit("CPC")))
    assert_same_rows(rows(attribution.last_paid_click(noisy, odd.leads)), rows(mart))


def test_one_row_per_paid_visitor(odd):
    mart = attribution.last_paid_click(odd.sessions, odd.leads)
    paid = odd.sessions.where(F.col("medium").isin("cpc", "cpm", "cpa", "youtube", "cpp",
                                                   "tg", "social"))
    assert mart.count() == paid.select("visitor_id").distinct().count()
    assert mart.groupBy("visitor_id").count().where("count > 1").count() == 0
