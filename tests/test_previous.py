"""The previous instant of a key equals a brute-force answer for any bucket width.

The rows are made up for the test: instants on both sides of hour and day
boundaries, exact repeats, a visitor active on one day only, and rows with a
null visitor or time.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from adtrail.operators.previous import previous_instant
from adtrail.sources.tables import SESSIONS_SCHEMA


def ts(s):
    return datetime.fromisoformat(s)


ROWS = [
    ("a", ts("2023-06-01 09:59:59"), "vk", "cpc", "x"),
    ("a", ts("2023-06-01 10:00:00"), "vk", "cpc", "x"),
    ("a", ts("2023-06-01 10:00:00"), "vk", "cpm", "x"),          # same instant
    ("a", ts("2023-06-01 23:59:59.999999"), "vk", "cpc", "x"),
    ("a", ts("2023-06-02 00:00:00"), "vk", "cpc", "x"),
    ("a", ts("2023-06-05 12:30:00"), "vk", "cpc", "x"),
    ("a", ts("2023-06-05 12:30:00"), "vk", "cpc", "x"),          # exact repeat
    ("b", ts("2023-06-03 08:00:00"), "yandex", "cpc", "y"),
    ("b", ts("2023-06-03 08:00:01"), "yandex", "cpc", "y"),
    ("c", ts("2023-06-04 15:00:00"), "vk", "tg", "z"),
    (None, ts("2023-06-04 15:00:00"), "vk", "tg", "z"),
    ("c", None, "vk", "tg", "z"),
]


def brute_force(rows):
    instants = sorted({(v, t) for v, t, *_ in rows if v is not None and t is not None})
    out = {}
    for v, t in instants:
        earlier = [u for w, u in instants if w == v and u < t]
        out[(v, t)] = max(earlier) if earlier else None
    return out


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3600, 86400])
def test_previous_instant_equals_brute_force(spark, bucket_seconds):
    df = spark.createDataFrame(ROWS, SESSIONS_SCHEMA)
    got = {(r.visitor_id, r.visit_date): r.previous
           for r in previous_instant(df, "visitor_id", "visit_date", bucket_seconds).collect()}
    assert got == brute_force(ROWS)
