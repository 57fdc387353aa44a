"""Touchpoints: paid visits, each visitor's latest and earliest visit, and leads.

Choosing one row per visitor is written as a grouped ``max``/``min`` over a
struct rather than a ``row_number`` window. The aggregate combines rows on the
map side before the shuffle, so a visitor holding a large share of all visits
(a crawler, say) reaches the reducer as one row per map task instead of as one
huge window partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.config import PAID_MEDIUMS
from adtrail.operators.hot_keys import (DEFAULT_MAX_HOT_KEYS, DEFAULT_SPLIT_ROWS, grid_left,
                                        grid_right, hot_keys, join_one_per_key)

UTM = ("utm_source", "utm_medium", "utm_campaign")
LEAD_COLUMNS = ("lead_id", "created_at", "amount", "closing_reason", "status_id")


def paid_visits(sessions: DataFrame, mediums: Iterable[str] = PAID_MEDIUMS,
                sources: Iterable[str] | None = None) -> DataFrame:
    """Visits through a paid medium, with the UTM labels renamed to ``utm_*``.

    Membership is exact: ``CPC`` or ``'cpc '`` is not paid and a null medium is
    not paid. With ``sources`` the source must also be one of them. Both lists
    become ``IN`` filters that Spark pushes into the Parquet scan.
    """
    condition = F.col("medium").isin(*mediums)
    if sources is not None:
        condition = condition & F.col("source").isin(*sources)
    return sessions.where(condition).select(
        "visitor_id", "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )


def _pick(df: DataFrame, key: str, time_col: str, columns: Iterable[str],
          latest: bool, out_time: str) -> DataFrame:
    """One row per ``key`` value (null is one more group): the latest or earliest by time.

    A null time ranks as the latest, so it wins a ``latest`` pick and loses an
    earliest pick. Rows at the same instant are split by the remaining columns,
    which makes the choice deterministic.
    """
    columns = list(columns)
    undated = F.col(time_col).isNull().alias("_undated")
    best = F.struct(undated, F.col(time_col).alias("_t"),
                    *[F.col(c).alias(c) for c in columns])
    agg = F.max(best) if latest else F.min(best)
    return (df.groupBy(key).agg(agg.alias("_best"))
            .select(key, F.col("_best._t").alias(out_time),
                    *[F.col(f"_best.{c}").alias(c) for c in columns]))


def last_visit(visits: DataFrame, columns: Iterable[str] = UTM) -> DataFrame:
    """Each visitor's latest visit among ``visits``; a null visit_date ranks as latest."""
    return _pick(visits, "visitor_id", "visit_date", columns, latest=True,
                 out_time="visit_date")


def one_visit_per_instant(visits: DataFrame) -> DataFrame:
    """Of a visitor's paid visits at one instant, the first by source, medium and campaign, nulls last."""
    labels = F.min(F.struct(*[x for c in UTM for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])).alias("_l")
    return (visits.groupBy("visitor_id", "visit_date").agg(labels)
            .select("visitor_id", "visit_date", *[F.col(f"_l.{c}").alias(c) for c in UTM]))


def first_visit(sessions: DataFrame) -> DataFrame:
    """Each visitor's earliest visit of any kind; a null visit_date ranks last.

    Columns: visitor_id, first_visit_date, source, medium, campaign.
    """
    return _pick(sessions, "visitor_id", "visit_date", ("source", "medium", "campaign"),
                 latest=False, out_time="first_visit_date")


def matchable_leads(leads: DataFrame) -> DataFrame:
    """Leads that can follow a visit: visitor and creation time known."""
    return leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())


def latest_lead(leads: DataFrame) -> DataFrame:
    """Each visitor's most recent lead (one row per visitor, all lead columns).

    Leads created at the same instant are split by lead_id, then the other columns.
    """
    order = ("created_at", "lead_id", "amount", "closing_reason", "status_id")
    best = F.struct(*[F.col(c) for c in order])
    return (matchable_leads(leads).groupBy("visitor_id").agg(F.max(best).alias("_l"))
            .select("visitor_id", *[F.col(f"_l.{c}").alias(c) for c in LEAD_COLUMNS]))


def credit_leads(leads: DataFrame, touches: DataFrame, time_col: str = "visit_date",
                 how: str = "inner", split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Attach to each lead the visitor's single touch row if the lead is at or after it.

    ``touches`` holds at most one row per visitor (a latest or first visit), so the join is
    many-to-one. A visitor with more than ``split_rows`` leads is joined in several tasks. The
    touch's columns keep their names; the lead's ``visitor_id`` is kept.
    """
    touch_side = touches.where(F.col(time_col).isNotNull()).withColumnRenamed("visitor_id", "_tv")
    return join_one_per_key(matchable_leads(leads), touch_side, "visitor_id", "_tv",
                            F.col("created_at") >= F.col(time_col), how, split_rows).drop("_tv")


def split_null_keys(df: DataFrame, keys: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose keys are all non-null, and the rest.

    Rows with a null key never match an equi-join, but a shuffle would still send
    all of them to one partition. Keeping them out of the join and adding them
    back afterwards removes that hot partition.
    """
    cond: Column | None = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond), df.where(~cond)


def visits_with_later_leads(visits: DataFrame, leads: DataFrame,
                            lead_columns: Iterable[str] = LEAD_COLUMNS,
                            split_rows: int = DEFAULT_SPLIT_ROWS,
                            max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """Every visit paired with every lead of the same visitor created at or after it.

    A visit without such a lead stays once with null lead columns. Repeated rows
    on either side multiply the pairs, since the result is the pairs themselves.

    A visitor with more than ``split_rows`` visits or leads is joined over a
    grid of cells (see ``adtrail.operators.hot_keys``), so no single task holds
    a busy visitor's rows. In a visitor split by its leads, a visit appears in
    several cells; its unmatched row is kept only in cell column 0 and only when
    the visit is later than all of the visitor's leads. Both inputs should be
    file scans, or in a fixed order within partitions, so that a retried task
    puts each row in the same cell (see ``hot_keys._row_salt``).
    """
    lead_columns = list(lead_columns)
    visit_columns = visits.columns
    keyed, unkeyed = split_null_keys(visits, ["visitor_id", "visit_date"])
    lead_rows = matchable_leads(leads).select("visitor_id", *lead_columns)
    hot = hot_keys(keyed, lead_rows, "visitor_id", "created_at", split_rows, max_hot_keys)
    if hot is None:
        lead_side = lead_rows.withColumnRenamed("visitor_id", "_lv")
        cond = ((keyed["visitor_id"] == lead_side["_lv"])
                & (lead_side["created_at"] >= keyed["visit_date"]))
        joined = keyed.join(lead_side, cond, "left").drop("_lv")
    else:
        left = grid_left(keyed, hot, "visitor_id")
        right = (grid_right(lead_rows, hot, "visitor_id")
                 .withColumnsRenamed({"visitor_id": "_lv", "_s1": "_r1", "_s2": "_r2"}))
        cond = ((left["visitor_id"] == right["_lv"]) & (left["_s1"] == right["_r1"])
                & (left["_s2"] == right["_r2"])
                & (right["created_at"] >= left["visit_date"]))
        single_column = F.coalesce(F.col("_m"), F.lit(1)) == 1
        no_later_lead = (F.col("_s2") == 0) & (F.col("visit_date") > F.col("_last"))
        joined = (left.join(right, cond, "left")
                  .where(F.col("_lv").isNotNull() | single_column | no_later_lead)
                  .select(*visit_columns, *lead_columns))
    schema = {f.name: f.dataType for f in lead_rows.schema.fields}
    padded = unkeyed.select("*", *[F.lit(None).cast(schema[c]).alias(c)
                                   for c in lead_columns])
    return joined.unionByName(padded)
