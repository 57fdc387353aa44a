"""Reading raw tables with declared types, and CSV extracts that round-trip."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import types as T

from adtrail.sources.csv_export import export_and_verify
from adtrail.sources.tables import LEADS_SCHEMA, SchemaMismatch, conform, read_table
from tests.conftest import data_dir


def test_tables_read_with_declared_types(spark):
    df = read_table(spark, data_dir("sf0.001"), "leads")
    assert df.schema == LEADS_SCHEMA


def test_missing_column_fails_before_running(spark):
    df = spark.createDataFrame([("v", "1")], "visitor_id string, lead_id string")
    with pytest.raises(SchemaMismatch, match="created_at"):
        conform(df, LEADS_SCHEMA, "leads")


def test_value_that_does_not_cast_fails(spark):
    # Made-up raw export with an amount that is not a number.
    df = spark.createDataFrame(
        [("v", "1", "2023-06-01 10:00:00", "12x", "r", "142")],
        "visitor_id string, lead_id string, created_at string, amount string, "
        "closing_reason string, status_id string")
    typed = conform(df, LEADS_SCHEMA, "leads")
    assert typed.schema == LEADS_SCHEMA
    with pytest.raises(Exception, match="cannot cast"):
        typed.collect()


def test_castable_text_is_converted(spark):
    df = spark.createDataFrame(
        [("v", "007", "2023-06-01 10:00:00", "120", None, "142")],
        "visitor_id string, lead_id string, created_at string, amount string, "
        "closing_reason string, status_id string")
    row = conform(df, LEADS_SCHEMA, "leads").first()
    assert (row.lead_id, row.amount, row.status_id) == ("007", 120, 142)
    assert row.created_at == datetime(2023, 6, 1, 10)


def test_csv_extract_round_trips_text_exactly(spark):
    # Made-up report rows: padding, Cyrillic, leading zeros, empty text, a line break.
    schema = T.StructType([
        T.StructField("lead_id", T.StringType()), T.StructField("label", T.StringType()),
        T.StructField("at", T.TimestampNTZType()), T.StructField("amount", T.LongType())])
    rows = [("001", "monday   ", datetime(2023, 6, 1, 10, 0, 0, 123000), 5),
            ("0000000042", " Успешная продажа ", None, None),
            ("7", "", datetime(2023, 6, 2), 0),
            ("8", "line one\nline two, \"quoted\"", datetime(2023, 6, 3, 1, 2, 3), -1)]
    report = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="adtrail-csv-"), "extract")
    back = export_and_verify(spark, report.coalesce(1), path)
    got = sorted(tuple(r) for r in back.collect())
    assert ("001", "monday   ", "2023-06-01 10:00:00.123", "5") in got
    assert ("0000000042", " Успешная продажа ", None, None) in got
    assert ("7", "", "2023-06-02 00:00:00.000", "0") in got
    assert ("8", "line one\nline two, \"quoted\"", "2023-06-03 01:02:03.000", "-1") in got
    header = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, header[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "lead_id,label,at,amount"
