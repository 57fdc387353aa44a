"""CSV extracts of a report, read back to prove they round-trip.

The extract has a header, UTF-8 text, an empty field for null and timestamps
as ``yyyy-MM-dd HH:mm:ss.SSS``. Text is written and read without trimming, so
padded labels and digit-only ids with leading zeros survive, and reading uses
an all-string schema so ``007`` is not turned into a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


class RoundTripMismatch(AssertionError):
    """The CSV read back differs from the report it was written from."""


def as_text(df: DataFrame) -> DataFrame:
    """Each column as the text the extract holds for it."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(c, TIMESTAMP_FORMAT).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header row."""
    df.write.mode("errorifexists").options(**_OPTIONS).csv(path)


# Stands for a quoted empty field while reading, so that it is not taken for null.
_EMPTY_MARK = "\u0001"


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder with every column as a string.

    An empty field is null and a quoted empty field (``""``) is empty text.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = spark.read.options(**{**_OPTIONS, "emptyValue": _EMPTY_MARK}).schema(schema).csv(path)
    return raw.select([F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                       for c in columns])


def export_and_verify(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write ``report`` to ``path`` as CSV, read it back, and check nothing changed.

    Returns the extract as read back. Raises ``RoundTripMismatch`` if a value
    differs from the report's text form.
    """
    expected = as_text(report)
    write_csv(report, path)
    back = read_csv_text(spark, path, report.columns)
    differs = expected.exceptAll(back).limit(1).count() + back.exceptAll(expected).limit(1).count()
    if differs:
        raise RoundTripMismatch(f"CSV extract at {path} does not match its report")
    return back
