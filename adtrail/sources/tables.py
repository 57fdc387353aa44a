"""The four raw marketing tables: declared types, reading and checking.

Values are kept exactly as the tracking and export systems wrote them: nothing
is trimmed, re-cased or deduplicated here, because several reports depend on
that raw text (``VK`` is not ``vk``, ``cpc `` is not paid).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSIONS_SCHEMA = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("campaign", T.StringType()),
])

LEADS_SCHEMA = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.LongType()),
])

AD_SPEND_SCHEMA = T.StructType([
    T.StructField("campaign_date", T.DateType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("daily_spent", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sessions": SESSIONS_SCHEMA,
    "leads": LEADS_SCHEMA,
    "vk_ads": AD_SPEND_SCHEMA,
    "ya_ads": AD_SPEND_SCHEMA,
}

TABLE_NAMES = tuple(SCHEMAS)


class MarketingTables(NamedTuple):
    """The four inputs of every report, typed as declared."""

    sessions: DataFrame
    leads: DataFrame
    vk_ads: DataFrame
    ya_ads: DataFrame


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column."""


def _checked_cast(name: str, column: Column, source: T.StructField,
                  target: T.DataType) -> Column:
    """Cast ``column`` to ``target``; a non-null value that does not cast fails the job.

    A column that is right already stays as it is, without an alias that would keep Spark
    from seeing that two uses of a table are the same scan.

    The check does not depend on the session's ANSI setting: ``try_cast`` gives
    null for a value that does not convert, and ``raise_error`` stops the task.
    """
    if source.dataType == target:
        return column if source.name == name else column.alias(name)
    converted = column.try_cast(target)
    return (F.when(column.isNotNull() & converted.isNull(),
                   F.raise_error(F.concat(F.lit(f"column {name}: cannot cast "),
                                          column.cast("string"),
                                          F.lit(f" to {target.simpleString()}"))))
            .otherwise(converted)
            .alias(name))


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``schema`` from ``df`` in order, cast to their types.

    Column names match case-insensitively, as Spark resolves them. Extra columns
    are dropped; a missing column raises ``SchemaMismatch`` before any job runs.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}")
    return df.select([
        _checked_cast(f.name, df[present[f.name.lower()].name],
                      present[f.name.lower()], f.dataType)
        for f in schema.fields
    ])


def table_path(tables_dir: str, name: str) -> str:
    """Where a raw table lives: ``<tables_dir>/<name>.parquet`` (file or folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from Parquet and conform it to its declared types."""
    raw = spark.read.parquet(table_path(tables_dir, name))
    return conform(raw, SCHEMAS[name], name)


class TableFolder:
    """The four raw tables of a folder, each read and checked on first use.

    Behaves like :class:`MarketingTables` (attributes, unpacking, indexing), but a
    report that needs only visits and leads never lists or reads the spend files.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self._spark = spark
        self._dir = tables_dir
        self._read: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = read_table(self._spark, self._dir, name)
        return self._read[name]

    @property
    def sessions(self) -> DataFrame:
        return self._get("sessions")

    @property
    def leads(self) -> DataFrame:
        return self._get("leads")

    @property
    def vk_ads(self) -> DataFrame:
        return self._get("vk_ads")

    @property
    def ya_ads(self) -> DataFrame:
        return self._get("ya_ads")

    def __iter__(self):
        return (self._get(n) for n in TABLE_NAMES)

    def __getitem__(self, i: int) -> DataFrame:
        return self._get(TABLE_NAMES[i])

    def __len__(self) -> int:
        return len(TABLE_NAMES)


def load_tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    """The four raw tables of ``tables_dir``, read when first used."""
    return TableFolder(spark, tables_dir)
