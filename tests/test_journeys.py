"""Paths before purchases and the credit of mediums, against plain versions on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, permutations

import pytest

from adtrail.config import PAID_MEDIUMS, Rules
from adtrail.plans.journeys import channel_coalition_credit, channel_removal_effect, conversion_paths, removal_effects
from adtrail.sources.tables import LEADS_SCHEMA, SESSIONS_SCHEMA

START = datetime(2023, 6, 1)
VISITORS = [f"v{i}" for i in range(25)]


@pytest.fixture(scope="module")
def rows():
    """Made-up visits and leads at whole six hours, so that many share an instant."""
    rng = random.Random(8)

    def moment():
        return rng.choice([None, *[START + timedelta(hours=6 * rng.randrange(60)) for _ in range(30)]])

    visits = [(rng.choice([None, *VISITORS]), moment(), "vk", rng.choice(["cpc", "cpm", "tg", "organic", "(none)", None]), rng.choice(["a", "b"])) for _ in range(260)]
    leads = [(rng.choice([None, *VISITORS]), str(i), moment(), rng.choice([None, 0, 100]), None, rng.choice([142, 142, 143, None])) for i in range(60)]
    return visits, leads


@pytest.fixture(scope="module")
def tables(spark, rows):
    visits, leads = rows
    return spark.createDataFrame(visits + visits[:30], SESSIONS_SCHEMA), spark.createDataFrame(leads + leads[:20], LEADS_SCHEMA)


def histories(rows) -> tuple[dict, list]:
    """Each visitor's distinct dated visits in order, and the dated purchases."""
    visits, leads = rows
    found = defaultdict(list)
    for visit in sorted({v for v in visits if v[0] and v[1]}, key=lambda v: (v[1], v[3] is None, v[3] or "")):
        found[visit[0]].append((visit[1], visit[3]))
    return found, [x for x in leads if x[0] and x[2] and x[5] == 142]


def test_paths_hold_every_change_of_medium(tables, rows):
    visits, purchases = histories(rows)
    expected = defaultdict(lambda: [0, None])
    for visitor, _, at, amount, *_ in purchases:
        path = " > ".join(label for label, _ in groupby(medium or "(none)" for t, medium in visits[visitor] if t <= at))
        if path:
            row = expected[path]
            row[0] += 1
            row[1] = row[1] if amount is None else (row[1] or 0) + amount
    found = conversion_paths(*tables).collect()
    assert {r.path: [r.purchases, r.revenue] for r in found} == expected
    assert len(found) == len(expected) > 10


def test_a_very_long_path_stays_whole(spark):
    visits = [("a", START + timedelta(minutes=7 * i), "vk", ("cpc", "tg", "tg", None)[i % 4], "c") for i in range(20_000)]
    leads = [("a", str(day), START + timedelta(days=day), 10, None, 142) for day in (50, 200)]
    found = conversion_paths(spark.createDataFrame(visits, SESSIONS_SCHEMA), spark.createDataFrame(leads, LEADS_SCHEMA)).collect()
    whole = ["cpc", "tg", "(none)"] * 5000
    first = sum(i % 4 != 2 for i in range(50 * 24 * 60 // 7 + 1))
    assert {r.path for r in found} == {" > ".join(whole), " > ".join(whole[:first])}


def lost_share(paths: Counter, without: str | None = "nothing") -> float:
    """The chance of a sale, by following the chain step by step until hardly anyone is on the way."""
    steps = defaultdict(Counter)
    for path, n in paths.items():
        for a, b in zip(path, path[1:], strict=False):
            steps[a][b] += n
    there, sales = {"start": 1.0}, 0.0
    for _ in range(3000):
        after = defaultdict(float)
        for state, share in there.items():
            for state_after, n in steps[state].items():
                if state_after != ("visit", without):
                    after[state_after] += share * n / steps[state].total()
        sales += after.pop("sale", 0)
        after.pop("lost", 0)
        there = after
    return sales


def test_removal_effects_follow_the_chain(tables, rows):
    visits, purchases = histories(rows)
    paths = Counter()
    for visitor, own in visits.items():
        # Distinct visits that differ in the campaign alone are steps of their own.
        sale = min((p[2] for p in purchases if p[0] == visitor and p[2] >= own[0][0]), default=None)
        used = [("visit", medium) for t, medium in own if sale is None or t <= sale]
        paths["start", *used, "sale" if sale else "lost"] += 1
    chance = lost_share(paths)
    mediums = {medium for own in visits.values() for _, medium in own}
    expected = {m: 1 - lost_share(paths, m) / chance for m in mediums}
    found = channel_removal_effect(*tables).collect()
    assert {r.medium: r.removal_effect for r in found} == pytest.approx(expected)
    assert {r.medium: r.credit_share for r in found} == pytest.approx({m: e / sum(expected.values()) for m, e in expected.items()})


def test_a_chain_solved_by_hand():
    """Of four visitors two come by a alone and one of them buys; two go from a to b, and one of these buys."""
    steps = [("start", None, "visit", "a", 4), ("visit", "a", "visit", "b", 2), ("visit", "a", "sale", None, 1), ("visit", "a", "lost", None, 1),
             ("visit", "b", "sale", None, 1), ("visit", "b", "lost", None, 1)]
    assert removal_effects(steps) == [("a", pytest.approx(1), pytest.approx(2 / 3)), ("b", pytest.approx(0.5), pytest.approx(1 / 3))]
    assert removal_effects([("start", None, "visit", None, 1), ("visit", None, "lost", None, 1)]) == [(None, None, None)]
    assert removal_effects([]) == []


def test_coalition_credit_equals_all_orders(tables, rows):
    visits, purchases = histories(rows)
    sets = []
    for visitor, own in visits.items():
        paid = [(t, m) for t, m in own if m in PAID_MEDIUMS]
        if paid:
            sale = min((p[2] for p in purchases if p[0] == visitor and p[2] >= paid[0][0]), default=None)
            sets.append((frozenset(m for t, m in paid if sale is None or t <= sale), sale is not None))

    def rate(chosen) -> float:
        buyers = [buyer for own, buyer in sets if own == frozenset(chosen)]
        return sum(buyers) / len(buyers) if buyers else 0

    credit = Counter()
    for own, _ in sets:
        orders = list(permutations(own))
        for order in orders:
            for i, medium in enumerate(order):
                credit[medium] += (rate(order[: i + 1]) - rate(order[:i])) / len(orders)
    found = {r.medium: (r.visitors, r.buyers, r.credit) for r in channel_coalition_credit(*tables).collect()}
    assert found == {m: (sum(m in s for s, _ in sets), sum(m in s and b for s, b in sets), pytest.approx(c, abs=1e-6)) for m, c in credit.items()}
    assert sum(c for *_, c in found.values()) == pytest.approx(sum(b for _, b in sets), abs=1e-5)


def test_nobody_came(spark, tables):
    nobody, rules = tables[0].limit(0), Rules()
    for report in (conversion_paths, channel_removal_effect, channel_coalition_credit):
        assert report(nobody, tables[1], rules).count() == 0
