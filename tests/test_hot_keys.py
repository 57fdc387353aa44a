"""Visit-lead pairs over a grid of join cells equal a brute-force pairing.

The rows are made up for the test: one busy visitor that owns most visits and
leads (with exact repeats and a tie at one instant), a visitor heavy only on
the lead side, a visitor heavy only on the visit side, a quiet visitor and
rows with a null visitor or time.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtrail.operators.hot_keys import hot_keys
from adtrail.operators.touch import LEAD_COLUMNS, credit_leads, visits_with_later_leads
from adtrail.plans.sql import report_sql
from adtrail.sources.tables import LEADS_SCHEMA, SESSIONS_SCHEMA, load_tables
from tests.builders import WON
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

T0 = datetime(2023, 6, 1, 8, 0, 0)


def _visit(visitor, hours, medium="cpc"):
    t = None if hours is None else T0 + timedelta(hours=hours)
    return (visitor, t, "vk", medium, "spring")


def _lead(visitor, lead_id, hours, amount=0):
    t = None if hours is None else T0 + timedelta(hours=hours)
    return (visitor, lead_id, t, amount, WON, 142)


def _rows():
    visits = [_visit("busy", h % 17) for h in range(40)]
    visits += [_visit("busy", 3)] * 5                       # exact repeats
    visits += [_visit("busy", 30)]                          # after every busy lead
    visits += [_visit("leady", 1), _visit("leady", 6), _visit("leady", 12)]
    visits += [_visit("visity", h) for h in range(12)]
    visits += [_visit("quiet", 2), _visit("quiet", 5)]
    visits += [_visit(None, 4), _visit("busy", None), _visit("nolead", 1)]
    leads = [_lead("busy", f"b{i}", (i * 5) % 20, i) for i in range(15)]
    leads += [_lead("busy", "b-rep", 9, 7)] * 3             # exact repeats
    leads += [_lead("leady", f"l{i}", i % 9, 10 * i) for i in range(14)]
    leads += [_lead("visity", "v1", 6, 1)]
    leads += [_lead("quiet", "q1", 5, 3), _lead("quiet", "q0", 1, 2)]
    leads += [_lead(None, "x", 3), _lead("busy", "b-undated", None)]
    return visits, leads


def _brute_force(visits, leads):
    """Each keyed visit with each lead of its visitor at or after it; else once with nulls."""
    out = Counter()
    for v in visits:
        matches = [lead for lead in leads
                   if v[0] is not None and v[1] is not None and lead[0] == v[0]
                   and lead[2] is not None and lead[2] >= v[1]]
        if not matches:
            out[(v[0], v[1], None, None)] += 1
        for lead in matches:
            out[(v[0], v[1], lead[1], lead[2])] += 1
    return out


@pytest.fixture(scope="module")
def frames(spark):
    visits, leads = _rows()
    return (visits, leads, spark.createDataFrame(visits, SESSIONS_SCHEMA),
            spark.createDataFrame(leads, LEADS_SCHEMA))


@pytest.mark.parametrize("split_rows", [1, 2, 3, 7, 10_000])
def test_grid_pairs_equal_brute_force(frames, split_rows):
    visits, leads, visits_df, leads_df = frames
    pairs = visits_with_later_leads(visits_df, leads_df, split_rows=split_rows)
    got = Counter((r.visitor_id, r.visit_date, r.lead_id, r.created_at)
                  for r in pairs.select("visitor_id", "visit_date", "lead_id",
                                        "created_at").collect())
    assert got == _brute_force(visits, leads)
    assert pairs.columns[:len(visits_df.columns)] == visits_df.columns


def test_hot_key_list_and_grid_size(frames):
    _, _, visits_df, leads_df = frames
    keyed = visits_df.where("visitor_id is not null and visit_date is not null")
    matchable = leads_df.where("visitor_id is not null and created_at is not null")
    hot = {r.visitor_id: (r._n, r._m) for r in
           hot_keys(keyed, matchable, "visitor_id", "created_at", split_rows=10).collect()}
    # busy: 46 dated visits and 18 dated leads; leady: 14 leads; visity: 12 visits.
    assert hot == {"busy": (5, 2), "leady": (1, 2), "visity": (2, 1)}


def test_the_busiest_keys_are_split_when_too_many_are_hot(frames):
    visits, leads, visits_df, leads_df = frames
    keyed = visits_df.where("visitor_id is not null and visit_date is not null")
    matchable = leads_df.where("visitor_id is not null and created_at is not null")
    hot = hot_keys(keyed, matchable, "visitor_id", "created_at", split_rows=1, max_hot_keys=2)
    assert {r.visitor_id for r in hot.collect()} == {"busy", "leady"}
    pairs = visits_with_later_leads(visits_df, leads_df, split_rows=1, max_hot_keys=2)
    got = Counter((r.visitor_id, r.visit_date, r.lead_id, r.created_at)
                  for r in pairs.collect())
    assert got == _brute_force(visits, leads)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_grid_pairs_on_real_tables_equal_plain_sql(spark, dataset):
    """Every visitor with more than two visits or leads goes through the grid."""
    folder = data_dir(dataset)
    t = load_tables(spark, folder)
    pairs = visits_with_later_leads(t.sessions, t.leads, split_rows=2).select(
        "visitor_id", "visit_date", "source", "medium", "campaign", *LEAD_COLUMNS)
    cols, expected = duckdb_rows(folder, report_sql("visit_lead_pairs"))
    assert pairs.columns == cols
    assert_same_rows([tuple(r) for r in pairs.collect()], expected)


def test_a_busy_visitors_leads_are_credited_in_several_tasks(spark, frames):
    visits, leads, visits_df, leads_df = frames
    first = visits_df.where("visit_date is not null").groupBy("visitor_id").agg(F.min("visit_date").alias("first"))
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        for how in ("inner", "left"):
            whole = credit_leads(leads_df, first, "first", how)
            split = credit_leads(leads_df, first, "first", how, split_rows=2)
            assert Counter(map(tuple, split.collect())) == Counter(map(tuple, whole.collect()))
            tasks = split.where("visitor_id = 'leady'").select(F.spark_partition_id()).distinct().count()
            assert tasks > 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


# Made-up rows: a few visitors (one of them null) and hours (some null), so keys
# repeat heavily and every grid shape from 1 x 1 upwards occurs.
_visitors = st.sampled_from(["a", "b", "c", None])
_hours = st.one_of(st.none(), st.integers(min_value=0, max_value=6))


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(visit_keys=st.lists(st.tuples(_visitors, _hours), max_size=30),
       lead_keys=st.lists(st.tuples(_visitors, _hours), max_size=30),
       split_rows=st.integers(min_value=1, max_value=4))
def test_grid_pairs_equal_brute_force_for_any_rows(spark, visit_keys, lead_keys, split_rows):
    visits = [_visit(v, h) for v, h in visit_keys]
    leads = [_lead(v, f"x{i}", h, i) for i, (v, h) in enumerate(lead_keys)]
    visits_df = spark.createDataFrame(visits, SESSIONS_SCHEMA)
    leads_df = spark.createDataFrame(leads, LEADS_SCHEMA)
    pairs = visits_with_later_leads(visits_df, leads_df, split_rows=split_rows)
    got = Counter((r.visitor_id, r.visit_date, r.lead_id, r.created_at)
                  for r in pairs.select("visitor_id", "visit_date", "lead_id",
                                        "created_at").collect())
    assert got == _brute_force(visits, leads)
