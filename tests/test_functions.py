"""Column expressions: exact ratios, calendar labels and whole days."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions import (blank_zero, day_text, exact_ratio, month_label, paying_flag,
                               percent, week_of_month, weekday_label, whole_days_between)


def expected_ratio(n, d, scale=2, mult=1):
    if n is None or d is None or d == 0:
        return None
    q = Decimal(n * mult) / Decimal(d)
    return q.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)),
                min_size=1, max_size=40))
def test_exact_ratio_matches_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(exact_ratio("n", "d").alias("r"), percent("n", "d").alias("p")).collect()
    for (n, d), row in zip(pairs, got):
        assert row.r == expected_ratio(n, d)
        assert row.p == expected_ratio(n, d, mult=100)


def test_ratio_rounds_half_away_from_zero(spark):
    rows = [(23, 160), (-23, 160), (1, 8), (-1, 8), (5, 0), (None, 3), (3, None)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r.p for r in df.select(percent("n", "d").alias("p")).collect()]
    assert got == [Decimal("14.38"), Decimal("-14.38"), Decimal("12.50"), Decimal("-12.50"),
                   None, None, None]
    assert df.select(percent("n", "d")).schema[0].dataType == T.DecimalType(38, 2)


def test_calendar_labels(spark):
    rows = [(datetime(2023, 6, 5, 10, 0),), (datetime(2023, 6, 29, 0, 0),),
            (datetime(2023, 5, 31, 23, 59, 59),), (None,)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("t", T.TimestampNTZType())]))
    got = [tuple(r) for r in df.select(day_text("t"), weekday_label("t"), week_of_month("t"),
                                       month_label("t")).collect()]
    assert got == [("2023-06-05", "monday   ", "1", "June     "),
                   ("2023-06-29", "thursday ", "5", "June     "),
                   ("2023-05-31", "wednesday", "5", "May      "),
                   (None, None, None, None)]


def test_whole_days_count_completed_24_hour_periods(spark):
    rows = [(datetime(2023, 6, 1, 23, 0), datetime(2023, 6, 3, 1, 0)),
            (datetime(2023, 6, 1, 23, 0), datetime(2023, 6, 2, 22, 59, 59)),
            (datetime(2023, 6, 1, 0, 0), datetime(2023, 6, 1, 0, 0))]
    schema = T.StructType([T.StructField("a", T.TimestampNTZType()),
                           T.StructField("b", T.TimestampNTZType())])
    df = spark.createDataFrame(rows, schema)
    assert [r[0] for r in df.select(whole_days_between("a", "b")).collect()] == [1, 0, 0]


def test_paying_flag_and_blank_zero(spark):
    df = spark.createDataFrame([(0,), (5,), (None,), (-3,)], "a long")
    got = [tuple(r) for r in df.select(paying_flag("a"), blank_zero("a")).collect()]
    assert got == [(None, None), (1, 5), (None, None), (1, -3)]


def test_day_text_of_a_date(spark):
    df = spark.createDataFrame([(date(2023, 6, 1),)], "d date")
    assert df.select(day_text(F.col("d"))).first()[0] == "2023-06-01"


def test_whole_days_ignore_the_session_time_zone(spark):
    rows = [(datetime(2023, 3, 11, 23, 0), datetime(2023, 3, 12, 23, 0)),
            (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 13, 2, 29, 59, 999999)),
            (datetime(2023, 6, 1, 0, 0, 0, 1), datetime(2023, 6, 3, 0, 0))]
    schema = T.StructType([T.StructField("a", T.TimestampNTZType()),
                           T.StructField("b", T.TimestampNTZType())])
    df = spark.createDataFrame(rows, schema)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(whole_days_between("a", "b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1, 0, 1]
