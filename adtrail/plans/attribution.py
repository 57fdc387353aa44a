"""Last-paid-click attribution and the reports that read the credited click.

A visitor's credit goes to their latest paid visit. Ranking ignores leads, so a
paid click after a purchase takes the credit and the purchase leaves the
report; at most one lead per visitor is shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.config import DEFAULT_RULES, Rules
from adtrail.functions.calendar import whole_days_between
from adtrail.operators.hot_keys import join_one_per_key
from adtrail.operators.stored import rows_sharing_keys
from adtrail.operators.touch import (LEAD_COLUMNS, UTM, credit_leads, last_visit,
                                     latest_lead, paid_visits)

MART_COLUMNS = ("visitor_id", "visit_date", *UTM, *LEAD_COLUMNS)


def last_paid_visit(sessions: DataFrame, rules: Rules = DEFAULT_RULES,
                    sources: tuple[str, ...] | None = None) -> DataFrame:
    """Each visitor's latest paid visit (null visitor_id is one more row), without leads."""
    return last_visit(paid_visits(sessions, rules.paid_mediums, sources))


def last_paid_click(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES,
                    sources: tuple[str, ...] | None = None) -> DataFrame:
    """The attribution table: per visitor, the latest paid visit and one lead after it.

    The lead shown is the visitor's most recent lead, provided it was created at
    or after the credited visit; otherwise the lead columns are null. Because
    the most recent lead qualifies whenever any lead does, the choice needs only
    a per-visitor maximum on each side, and both sides arrive partitioned by
    visitor, so the final join adds no shuffle.
    """
    visits = last_paid_visit(sessions, rules, sources)
    lead = latest_lead(leads).withColumnRenamed("visitor_id", "_lv")
    cond = ((visits["visitor_id"] == lead["_lv"])
            & (lead["created_at"] >= visits["visit_date"]))
    return visits.join(lead, cond, "left").select(*MART_COLUMNS)


def top_by_amount(mart: DataFrame, limit: int | None = 10) -> DataFrame:
    """The attributed visitors with the largest lead amounts, in report order.

    Order: amount descending, then visit_date and the UTM triple ascending, all
    with nulls last; visitor_id breaks the remaining ties.
    """
    ordered = mart.orderBy(F.col("amount").desc_nulls_last(),
                           F.col("visit_date").asc_nulls_last(),
                           *[F.col(c).asc_nulls_last() for c in UTM],
                           F.col("visitor_id").asc_nulls_last())
    return ordered.limit(limit) if limit is not None else ordered


def credited_purchases(sessions: DataFrame, leads: DataFrame,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchase leads at or after their visitor's latest paid visit, with whole days between.

    Every qualifying lead row counts, repeats included; the credited visit's
    visit_date and UTM triple come along.
    """
    purchases = leads.where(F.col("status_id") == rules.purchase_status)
    buyers_visits = rows_sharing_keys(sessions, purchases, "visitor_id")
    credited = credit_leads(purchases, last_paid_visit(buyers_visits, rules))
    return credited.withColumn("days", whole_days_between("visit_date", "created_at"))


def credited_leads(sessions: DataFrame, leads: DataFrame,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Leads of every status at or after their visitor's latest paid visit, with whole days between."""
    credited = credit_leads(leads, last_paid_visit(sessions, rules))
    return credited.withColumn("days", whole_days_between("visit_date", "created_at"))


def multi_lead_visitors(sessions: DataFrame, leads: DataFrame,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visitors whose credited paid click is followed by two or more leads."""
    credited = credit_leads(leads, last_paid_visit(sessions, rules))
    return (credited.groupBy("visitor_id", "visit_date")
            .agg(F.count(F.lit(1)).alias("qualifying_leads"),
                 F.count_distinct("lead_id").alias("distinct_leads"),
                 F.count_if(F.col("status_id") == rules.purchase_status).alias("purchases"))
            .where(F.col("qualifying_leads") >= 2)
            .select("visitor_id", "visit_date", "qualifying_leads", "distinct_leads",
                    "purchases"))


def unattributed_leads(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads that no visit of their visitor precedes, with the reason.

    ``no_visitor``: the visitor never appears in sessions (or is null).
    ``lead_before_visits``: the visitor exists but has no visit at or before the
    lead (or the lead has no creation time).
    """
    seen = (sessions.where(F.col("visitor_id").isNotNull())
            .groupBy("visitor_id")
            .agg(F.min("visit_date").alias("_first"))
            .withColumnRenamed("visitor_id", "_sv"))
    keyed = leads.where(F.col("visitor_id").isNotNull())
    joined = join_one_per_key(keyed, seen, "visitor_id", "_sv", how="left")
    unmatched = (joined.where(F.col("_sv").isNull() | F.col("created_at").isNull()
                              | F.col("_first").isNull()
                              | (F.col("_first") > F.col("created_at")))
                 .withColumn("reason", F.when(F.col("_sv").isNull(), F.lit("no_visitor"))
                             .otherwise(F.lit("lead_before_visits")))
                 .drop("_sv", "_first"))
    orphan = leads.where(F.col("visitor_id").isNull()).withColumn(
        "reason", F.lit("no_visitor"))
    return unmatched.unionByName(orphan)
