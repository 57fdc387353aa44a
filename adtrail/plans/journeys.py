"""What visitors went through before they bought: paths of mediums and what each medium adds to them.

``conversion_paths`` lists the paths of purchases. ``channel_removal_effect`` treats all
visits as steps of a Markov chain and asks how many sales would be lost without a medium.
``channel_coalition_credit`` divides buyers among the mediums by what each adds to the
others. Visitors' histories are handled day by day; none is gathered in one task.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from math import factorial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.config import DEFAULT_RULES, Rules
from adtrail.operators.hot_keys import join_one_per_key, rows_of_keys
from adtrail.operators.running import running_totals
from adtrail.operators.stored import rows_sharing_keys, split_by_keys, stored
from adtrail.plans.revision import dated_paid_visits, distinct_purchases

NO_MEDIUM = "(none)"
STEP = " > "


def dated_visits(sessions: DataFrame) -> DataFrame:
    """Visits whose visitor and time are known."""
    return sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())


def with_previous(points: DataFrame, columns: list[str], order: list[Column]) -> DataFrame:
    """``points`` with ``previous``, a struct of the ``columns`` of the visitor's point before, null at the first.

    Points are ordered within (visitor, day) partitions; a day's first one takes the last
    of the latest earlier day, so a busy visitor is not gathered in one task.
    """
    row = F.struct(*columns)
    dated = points.withColumn("_day", F.to_date("visit_date"))
    in_day = Window.partitionBy("visitor_id", "_day").orderBy(*order)
    placed = stored(dated.withColumns({"_before": F.lag(row).over(in_day), "_next": F.lead(F.lit(1)).over(in_day)}))
    last = placed.where("_next is null").select("visitor_id", "_day", row.alias("_last"))
    days = Window.partitionBy("visitor_id").orderBy("_day")
    earlier = last.select("visitor_id", "_day", F.lag("_last").over(days).alias("_earlier"))
    return (placed.join(earlier, ["visitor_id", "_day"])
            .select(*points.columns, F.coalesce("_before", "_earlier").alias("previous")))


def _by_time() -> list[Column]:
    return [F.col("visit_date"), F.col("medium").asc_nulls_last()]


def conversion_paths(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases and revenue per distinct sequence of mediums before them.

    Only visits that change the medium count. They are cut at the visitor's purchases:
    each day's part between two purchases becomes a piece of text, and a purchase's path
    is made of the pieces before it, so nothing longer than the path itself is held.
    """
    purchases = distinct_purchases(leads, rules).select("visitor_id", "created_at", "amount")
    bought = purchases.groupBy("visitor_id", F.col("created_at").alias("at")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue"))
    visits = rows_sharing_keys(dated_visits(sessions), bought, "visitor_id").select("visitor_id", "visit_date", "medium").distinct()
    visits = rows_of_keys(visits, bought, "visitor_id").withColumn("label", F.coalesce("medium", F.lit(NO_MEDIUM)))
    changes = (with_previous(visits, ["label"], _by_time())
               .where(F.col("previous").isNull() | (F.col("previous.label") != F.col("label"))))
    # The purchases still to come number the parts between them: a part is followed by as many as its visits.
    events = bought.select("visitor_id", "at", F.lit(1).alias("ahead")).unionByName(
        changes.select("visitor_id", F.col("visit_date").alias("at"), F.struct(F.col("medium").isNull().alias("unnamed"), "medium", "label").alias("visit")),
        allowMissingColumns=True)
    numbered = running_totals(events, "visitor_id", "at", ["ahead"], backwards=True)

    def text(order: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order.alias("at"), "part"))), lambda x: x["part"]), STEP)

    parts = (numbered.where("visit is not null and ahead > 0")
             .groupBy("visitor_id", "ahead", F.to_date("at").alias("day"))
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "visit"))), lambda x: x["visit"]["label"]).alias("labels"))
             .select("visitor_id", "ahead", "day", F.array_join("labels", STEP).alias("part"))
             .groupBy("visitor_id", "ahead").agg(text(F.col("day")).alias("part")))
    places = Window.partitionBy("visitor_id").orderBy(F.desc("at"))
    so_far = Window.partitionBy("visitor_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paths = (bought.withColumn("ahead", F.row_number().over(places)).join(parts, ["visitor_id", "ahead"], "left")
             .withColumn("path", F.array_join(F.collect_list("part").over(so_far), STEP)))
    return (paths.where("path != ''").groupBy("path")
            .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")))


def channel_steps(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How often visitors went from one state to the next: ``state, medium, next_state, next_medium, steps``.

    A state is ``start``, ``visit`` (with its medium, which may be null), ``sale`` or ``lost``. A visitor's path
    ends in a sale with the earliest purchase at or after its first visit, and later visits are left out.
    """
    purchases = distinct_purchases(leads, rules)
    buyers, others = split_by_keys(dated_visits(sessions), F.xxhash64("visitor_id"), purchases.select(F.xxhash64("visitor_id")))
    first = buyers.groupBy("visitor_id").agg(F.min("visit_date").alias("first_visit"))
    sales = first_purchase_since(first, "first_visit", leads, rules).withColumnRenamed("visitor_id", "buyer")
    until_sale = (join_one_per_key(buyers, sales, "visitor_id", "buyer", how="left").drop("buyer")
                  .where("sale_at is null or visit_date <= sale_at"))
    used = others.unionByName(until_sale, allowMissingColumns=True).distinct().withColumn("day", F.to_date("visit_date"))
    # Steps within a day are found in (visitor, day) partitions. Those between days need a day's first and last
    # medium alone, so a busy visitor is not gathered in one task. Different visits of one medium at one instant
    # are steps from the medium to itself.
    in_day, days = Window.partitionBy("visitor_id", "day").orderBy(*_by_time()), Window.partitionBy("visitor_id").orderBy("day")
    medium = F.struct("medium")
    placed = stored(used.select(
        "visitor_id", "day", "medium", F.col("sale_at").isNotNull().alias("sold"), F.lag(medium).over(in_day).alias("previous"),
        F.first(medium).over(in_day).alias("first"), F.lead(F.lit(1)).over(in_day).isNull().alias("last")))

    def step(state: Column | str, medium: str, next_state: Column | str, next_medium: Column) -> Column:
        state, next_state = (F.lit(x) if isinstance(x, str) else x for x in (state, next_state))
        return F.struct(state.alias("state"), F.col(medium).alias("medium"), next_state.alias("next_state"), next_medium.alias("next_medium"))

    within = placed.where("previous is not null").select(step("visit", "previous.medium", "visit", F.col("medium")).alias("step"))
    by_day = placed.where("last").select(
        "medium", "sold", "first", F.lag(medium).over(days).alias("before"), F.lead(F.lit(1)).over(days).isNull().alias("final"))
    came = step(F.when(F.col("before").isNull(), "start").otherwise("visit"), "before.medium", "visit", F.col("first.medium"))
    went = step("visit", "medium", F.when(F.col("sold"), "sale").otherwise("lost"), F.lit(None).cast("string"))
    between = by_day.select(F.explode(F.array_compact(F.array(came, F.when(F.col("final"), went)))).alias("step"))
    return (within.unionByName(between).select("step.*").groupBy("state", "medium", "next_state", "next_medium")
            .agg(F.count(F.lit(1)).alias("steps")))


def first_purchase_since(visitors: DataFrame, since: str, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``visitor_id`` and ``sale_at``, the visitor's earliest purchase at or after ``since``; visitors without one are left out.

    ``visitors`` has one row per visitor.
    """
    purchases = distinct_purchases(leads, rules).select("visitor_id", "created_at").distinct()
    ones = visitors.select(F.col("visitor_id").alias("_visitor"), F.col(since).alias("_since"))
    return (join_one_per_key(purchases, ones, "visitor_id", "_visitor", F.col("created_at") >= F.col("_since"))
            .groupBy("visitor_id").agg(F.min("created_at").alias("sale_at")))


def removal_effects(steps: list[tuple[str, str | None, str, str | None, int]]) -> list[tuple[str | None, float | None, float | None]]:
    """Medium, removal effect and credit share, from the counts of ``channel_steps``.

    A chain without a medium loses the paths that ever reach it, so its chance of a sale falls by the
    chance of reaching the medium times that of a sale from there. All follow from one inverse matrix.
    """
    states = sorted({(s, m) for s, m, _, _, _ in steps}, key=lambda x: (x[0], x[1] is None, x[1] or ""))
    place = {state: i for i, state in enumerate(states)}
    if not states:
        return []
    moves, sale = np.zeros((len(states), len(states))), np.zeros(len(states))
    out = np.zeros(len(states))
    for state, medium, next_state, next_medium, n in steps:
        out[place[state, medium]] += n
        if next_state == "visit":
            moves[place[state, medium], place[next_state, next_medium]] += n
        elif next_state == "sale":
            sale[place[state, medium]] += n
    visits = np.linalg.inv(np.eye(len(states)) - moves / out[:, None])
    chance, start = visits @ (sale / out), place["start", None]
    mediums = [(medium, i) for (state, medium), i in place.items() if state == "visit"]
    if not sale.any():
        return [(medium, None, None) for medium, _ in mediums]
    effects = [float(visits[start, i] / visits[i, i] * chance[i] / chance[start]) for _, i in mediums]
    return [(medium, effect, effect / sum(effects)) for (medium, _), effect in zip(mediums, effects, strict=True)]


def channel_removal_effect(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per medium: the share of sales lost without it, and its share of the credit.

    The counts of steps, a row per pair of mediums that follow one another, are solved on the driver.
    """
    effects = removal_effects([tuple(r) for r in channel_steps(sessions, leads, rules).collect()])
    return sessions.sparkSession.createDataFrame(effects, "medium string, removal_effect double, credit_share double")


def coalition_counts(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visitors and buyers per set of paid mediums, held as the sum of 2 to the place of each in ``rules.paid_mediums``.

    A buyer's set holds the mediums up to the earliest purchase at or after the first paid visit.
    """
    bit = F.lit(0).cast("long")
    for i, medium in enumerate(rules.paid_mediums):
        bit = F.when(F.col("utm_medium") == medium, 1 << i).otherwise(bit)
    first = dated_paid_visits(sessions, rules).groupBy("visitor_id", bit.alias("medium")).agg(F.min("visit_date").alias("at"))
    sales = first_purchase_since(first.groupBy("visitor_id").agg(F.min("at").alias("since")), "since", leads, rules)
    return (first.join(sales, "visitor_id", "left").where("sale_at is null or at <= sale_at")
            .groupBy("visitor_id").agg(F.sum("medium").alias("mediums"), F.max(F.col("sale_at").isNotNull()).alias("buyer"))
            .groupBy("mediums").agg(F.count(F.lit(1)).alias("visitors"), F.count_if("buyer").alias("buyers")))


def coalition_credits(counts: dict[int, tuple[int, int]]) -> dict[int, Fraction]:
    """The credit of each medium, a bit, from the visitors and buyers of each set.

    For a visitor it is the medium's average gain in the share of buyers over all orders in
    which the mediums of the visitor's set could have been added (the Shapley value).
    """
    def rate(chosen: int) -> Fraction:
        visitors, buyers = counts.get(chosen, (0, 0))
        return Fraction(buyers, visitors) if visitors and chosen else Fraction(0)

    credits: dict[int, Fraction] = defaultdict(Fraction)
    for full, (visitors, _) in counts.items():
        size, before = full.bit_count(), full
        while before:  # all smaller sets, each without at least one medium
            before = (before - 1) & full
            k = before.bit_count()
            share = Fraction(factorial(k) * factorial(size - k - 1), factorial(size)) * visitors
            missing = full & ~before
            while missing:
                medium = missing & -missing
                missing ^= medium
                credits[medium] += share * (rate(before | medium) - rate(before))
    return credits


def channel_coalition_credit(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per paid medium: the visitors and buyers who came through it, and its credit for the buyers.

    Only the counts per set of mediums reach the driver, at most 2 to the number of paid mediums.
    """
    counts = {r.mediums: (r.visitors, r.buyers) for r in coalition_counts(sessions, leads, rules).collect()}
    credits = coalition_credits(counts)
    rows = [(medium, *(sum(c[k] for mediums, c in counts.items() if mediums >> i & 1) for k in (0, 1)), float(round(credits[1 << i], 6)))
            for i, medium in enumerate(rules.paid_mediums) if any(mediums >> i & 1 for mediums in counts)]
    return sessions.sparkSession.createDataFrame(rows, "medium string, visitors long, buyers long, credit double")
