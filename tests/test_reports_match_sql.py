"""Every report with a plain SQL statement returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from adtrail import jobs
from adtrail.plans.sql import report_sql, reports_with_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

# Reports whose order is total and part of the result.
ORDERED = {"last_paid_click_top10", "last_paid_click_csv_export",
           "campaign_performance_top15", "campaign_performance_cost_once_top15",
           "campaign_budget_alerts", "lead_response_by_status",
           "campaign_spend_share_by_week", "paid_visit_gap_days",
           "first_to_last_touch_days"}

DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reports_with_sql())
def test_report_matches_sql(spark, name, dataset):
    tables_dir = data_dir(dataset)
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, report_sql(name))
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, ordered=name in ORDERED)
