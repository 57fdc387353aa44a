"""Structured Streaming versions of the spend, traffic and attribution reports.

Each stream reads Parquet files as they land, keeps its running aggregates in
Spark's state store (checkpointed), and writes every micro-batch's changed rows
into a :class:`VersionedStore` table through ``foreachBatch``. A micro-batch is
committed under its batch id; after a restart Spark replays the last unfinished
batch, and a batch id already committed is skipped, so no row is lost or
counted twice.

No watermark is set: visits, leads and spend may arrive long after the day
they belong to, and a late row must still change its group. State is one entry
per group (campaign-day key, channel-day visitor, visitor), which is the size
of the result itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adtrail.config import DEFAULT_RULES, Rules
from adtrail.functions.calendar import day_text
from adtrail.operators.spend import SPEND_KEY
from adtrail.plans.incremental import (LEAD_STRUCT, VISIT_STRUCT, VISITORS_SCHEMA,
                                       AttributionStore, mart_from_visitors)
from adtrail.operators.touch import UTM, matchable_leads, paid_visits
from adtrail.sources.tables import AD_SPEND_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA
from adtrail.sources.versioned import PART, VersionedStore


def streamable(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(streamable(spark, path))


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return cond


def upsert_sink(store: VersionedStore, table: str, keys: list[str],
                part: Callable[[], Column], schema: T.StructType,
                name: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing the rows of ``keys`` seen in each batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        tag = f"{name}-{batch_id}"
        if tag in store.committed_batches():
            return
        rows = batch.select(*schema.fieldNames()).withColumn(PART, part())
        rows = store.spark.read.parquet(
            _stage_rows(store, rows, f"{table}-batch"))
        touched = [r[0] for r in rows.select(PART).distinct().collect()]
        current = store.read(table, schema, touched)
        ids = rows.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        kept = current.join(ids, _null_safe_keys(current, ids, keys), "left_anti")
        merged = kept.withColumn(PART, part()).unionByName(rows.select(*schema.fieldNames(), PART))
        store.commit(tag, [store.stage(table, merged, touched)])

    return sink


def _stage_rows(store: VersionedStore, rows: DataFrame, name: str) -> str:
    from adtrail.sources.outputs import write_run
    return write_run(rows, f"{store.root}/staging/{name}")


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
           mode: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# --- spend ------------------------------------------------------------------

SPEND_STREAM_SCHEMA = T.StructType([
    T.StructField("platform", T.StringType()), *AD_SPEND_SCHEMA.fields[:4],
    T.StructField("spent", T.LongType()), T.StructField("entries", T.LongType())])


def start_daily_spend(spark: SparkSession, vk_path: str, ya_path: str, root: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running spend and entries per platform, campaign day and UTM triple."""
    tagged = (read_stream(spark, vk_path, AD_SPEND_SCHEMA).withColumn("platform", F.lit("vk"))
              .unionByName(read_stream(spark, ya_path, AD_SPEND_SCHEMA)
                           .withColumn("platform", F.lit("yandex"))))
    totals = tagged.groupBy("platform", *SPEND_KEY).agg(
        F.sum("daily_spent").alias("spent"), F.count(F.lit(1)).alias("entries"))
    store = VersionedStore(spark, root)
    sink = upsert_sink(store, "spend", ["platform", *SPEND_KEY],
                       lambda: F.col("campaign_date").cast("string"),
                       SPEND_STREAM_SCHEMA, "daily_spend")
    return _start(totals, sink, f"{root}/_checkpoint", "update", available_now, None)


def daily_spend_table(spark: SparkSession, root: str) -> DataFrame:
    return VersionedStore(spark, root).read("spend", SPEND_STREAM_SCHEMA)


# --- channel traffic ----------------------------------------------------------

TRAFFIC_SCHEMA = T.StructType([
    T.StructField("visit_date", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()), T.StructField("visitor_id", T.StringType()),
    T.StructField("visits", T.LongType())])


def start_channel_traffic(spark: SparkSession, sessions_path: str, root: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running visits per visit day, source, medium and visitor."""
    visits = read_stream(spark, sessions_path, SESSIONS_SCHEMA)
    per_visitor = visits.groupBy(day_text("visit_date").alias("visit_date"), "source",
                                 "medium", "visitor_id").agg(
        F.count(F.lit(1)).alias("visits"))
    store = VersionedStore(spark, root)
    sink = upsert_sink(store, "traffic", ["visit_date", "source", "medium", "visitor_id"],
                       lambda: F.coalesce(F.col("visit_date"), F.lit("__none__")),
                       TRAFFIC_SCHEMA, "channel_traffic")
    return _start(per_visitor, sink, f"{root}/_checkpoint", "update", available_now, None)


def channel_traffic_table(spark: SparkSession, root: str) -> DataFrame:
    """Visits and distinct visitors per visit day, source and medium."""
    rows = VersionedStore(spark, root).read("traffic", TRAFFIC_SCHEMA)
    return rows.groupBy("visit_date", "source", "medium").agg(
        F.sum("visits").alias("visits"), F.count("visitor_id").alias("visitors"))


# --- last paid click ----------------------------------------------------------

def start_last_paid_click(spark: SparkSession, sessions_path: str, leads_path: str,
                          root: str, buckets: int = 64, rules: Rules = DEFAULT_RULES,
                          available_now: bool = True) -> StreamingQuery:
    """Per-visitor latest paid visit and latest lead, kept in the state store."""
    visits = paid_visits(read_stream(spark, sessions_path, SESSIONS_SCHEMA),
                         rules.paid_mediums).select(
        "visitor_id",
        F.struct(F.col("visit_date").isNull().alias("_undated"), "visit_date", *UTM)
        .alias("visit"),
        F.lit(None).cast(LEAD_STRUCT).alias("lead"))
    leads = matchable_leads(read_stream(spark, leads_path, LEADS_SCHEMA)).select(
        "visitor_id", F.lit(None).cast(VISIT_STRUCT).alias("visit"),
        F.struct("created_at", "lead_id", "amount", "closing_reason", "status_id")
        .alias("lead"))
    state = visits.unionByName(leads).groupBy("visitor_id").agg(
        F.max("visit").alias("visit"), F.max("lead").alias("lead"))
    store = VersionedStore(spark, root)
    sink = upsert_sink(store, "visitors", ["visitor_id"],
                       lambda: F.pmod(F.xxhash64("visitor_id"), F.lit(buckets)).cast("string"),
                       VISITORS_SCHEMA, "last_paid_click")
    return _start(state, sink, f"{root}/_checkpoint", "update", available_now, None)


def last_paid_click_table(spark: SparkSession, root: str) -> DataFrame:
    """The attribution table from the stored per-visitor state."""
    return mart_from_visitors(VersionedStore(spark, root).read("visitors", VISITORS_SCHEMA))


# --- campaign performance -------------------------------------------------------

_KINDS = ("sessions", "leads", "vk_ads", "ya_ads")


def start_campaign_performance(spark: SparkSession, paths: dict[str, str], root: str,
                               rules: Rules = DEFAULT_RULES,
                               available_now: bool = True) -> StreamingQuery:
    """Campaign-day performance (spend once) revised as all four tables stream in.

    The four streams are read as one; each micro-batch's new rows are merged by
    :class:`AttributionStore`, which moves visitors between days and rewrites
    only the days that changed.
    """
    schemas = {"sessions": SESSIONS_SCHEMA, "leads": LEADS_SCHEMA,
               "vk_ads": AD_SPEND_SCHEMA, "ya_ads": AD_SPEND_SCHEMA}
    parts = [read_stream(spark, paths[k], schemas[k]).withColumn("_kind", F.lit(k))
             for k in _KINDS]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    store = AttributionStore(spark, root, rules=rules)

    def sink(batch: DataFrame, batch_id: int) -> None:
        tag = f"campaign_performance-{batch_id}"
        if tag in store.store.committed_batches():
            return
        kinds = {r[0] for r in batch.select("_kind").distinct().collect()}
        pick = {k: batch.where(F.col("_kind") == k).select(*schemas[k].fieldNames())
                if k in kinds else None for k in _KINDS}
        if not kinds:
            return
        store.apply(tag, pick["sessions"], pick["leads"], pick["vk_ads"], pick["ya_ads"])

    return _start(rows, sink, f"{root}/_checkpoint", "append", available_now, None)


def campaign_performance_table(spark: SparkSession, root: str) -> DataFrame:
    return AttributionStore(spark, root).report()
