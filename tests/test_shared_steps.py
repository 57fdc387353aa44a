"""Reports of several steps read the visits once, not once for every step that follows."""

import datetime as dt

import pytest

from adtrail import jobs
from adtrail.operators.running import running_totals
from adtrail.plans import forecast, journeys, refunds, revision
from adtrail.sources.tables import load_tables

from .conftest import data_dir

REPORTS = {
    "channel_steps": lambda t: journeys.channel_steps(t.sessions, t.leads),
    "multi_touch_attribution": lambda t: revision.multi_touch_attribution(t.sessions, t.leads),
    "conversion_paths": lambda t: journeys.conversion_paths(t.sessions, t.leads),
    "campaign_purchase_forecast": lambda t: forecast.campaign_purchase_forecast(t.sessions, t.leads, dt.datetime(2023, 7, 1)),
    "automated_clicks": lambda t: refunds.automated_clicks(t.sessions),
}


def scans(df, table):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("FileScan parquet" in line and table in line for line in plan.splitlines())


@pytest.mark.parametrize("name", REPORTS)
def test_no_step_reads_the_visits_again(spark, name):
    assert scans(REPORTS[name](load_tables(spark, data_dir("sf0.001"))), "sessions.parquet") <= 1


def test_totals_of_totals_read_their_events_once(spark, tmp_path):
    path = str(tmp_path / "events.parquet")
    at = dt.datetime(2023, 6, 1)
    spark.createDataFrame([("a", at + dt.timedelta(hours=h), 1) for h in (0, 1, 30)], "k string, at timestamp_ntz, n long").write.parquet(path)
    totals = spark.read.parquet(path)
    for _ in range(3):
        totals = running_totals(totals, "k", "at", ["n"])
    assert scans(totals, "") <= 2  # one for the totals within days, one for those of earlier days
    assert sorted(r.n for r in totals.collect()) == [1, 4, 10]


@pytest.mark.parametrize("name", ["lead_close_p90", "first_touch_won_pairs"])
def test_touches_are_sought_for_visitors_with_leads_only(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    visits = plan[plan.index("Aggregate [visitor_id"):]
    assert "key_mask" in visits
