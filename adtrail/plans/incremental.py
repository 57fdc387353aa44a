"""Keeping the attribution table and campaign-day performance current.

New visits, leads and spend arrive in batches, in any time order and with
repeats. A later paid click moves its visitor to another day or campaign, so
stored results are revised, not only appended. The store keeps four tables in
a :class:`VersionedStore` and updates them together per batch:

``visitors``  per visitor, the latest paid visit and the latest lead seen so far,
              bucketed by a hash of visitor_id. Both are maxima, so merging a
              batch is idempotent and order-free.
``mart``      the attribution table, partitioned by the credited visit's day.
``spend``     per campaign-day key and batch, the batch's spend sum, partitioned
              by campaign day; keying by batch makes re-applying a batch replace
              its own contribution instead of adding it twice.
``report``    campaign-day performance with spend counted once, by visit day.

A batch touches only the visitor buckets of its visitors and the days whose
groups can change: the old and new credited days of its visitors and the days
of its spend. Only those partitions are rewritten; a day left without groups
becomes empty. Rows are shuffled once per batch, to meet their visitor's state.
The days of ``mart`` are then filtered from ``visitors``, which needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.config import DEFAULT_RULES, Rules
from adtrail.operators.spend import SPEND_KEY
from adtrail.operators.touch import UTM, matchable_leads, paid_visits
from adtrail.plans.attribution import MART_COLUMNS
from adtrail.plans.campaigns import campaign_performance_cost_once
from adtrail.sources.outputs import write_run
from adtrail.sources.versioned import PART, VersionedStore

NO_DAY = "__none__"

VISIT_STRUCT = T.StructType([
    T.StructField("_undated", T.BooleanType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
])
LEAD_STRUCT = T.StructType([
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.LongType()),
])
VISITORS_SCHEMA = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit", VISIT_STRUCT),
    T.StructField("lead", LEAD_STRUCT),
])
# What a batch writes besides: the credited days, before and now, of a visitor that it changed.
UPDATED_SCHEMA = T.StructType([*VISITORS_SCHEMA.fields, T.StructField("revised_days", T.ArrayType(T.StringType()))])
MART_SCHEMA = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    *VISIT_STRUCT.fields[1:],
    T.StructField("lead_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.LongType()),
])
SPEND_SCHEMA = T.StructType([
    T.StructField("campaign_date", T.DateType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("spent", T.LongType()),
])
REPORT_SCHEMA = T.StructType([
    T.StructField("visit_date", T.StringType()),
    T.StructField("visitors_count", T.LongType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("total_cost", T.LongType()),
    T.StructField("leads_count", T.LongType()),
    T.StructField("purchases_count", T.LongType()),
    T.StructField("revenue", T.LongType()),
])


def visitor_rows(sessions: DataFrame | None, leads: DataFrame | None,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The batch's paid visits and leads, each as the state of a visitor with nothing else."""
    parts = []
    if sessions is not None:
        v = paid_visits(sessions, rules.paid_mediums)
        parts.append(v.select(
            "visitor_id",
            F.struct(F.col("visit_date").isNull().alias("_undated"), "visit_date", *UTM)
            .alias("visit"),
            F.lit(None).cast(LEAD_STRUCT).alias("lead")))
    if leads is not None:
        ld = matchable_leads(leads)
        parts.append(ld.select(
            "visitor_id", F.lit(None).cast(VISIT_STRUCT).alias("visit"),
            F.struct("created_at", "lead_id", "amount", "closing_reason", "status_id")
            .alias("lead")))
    if not parts:
        raise ValueError("a batch needs sessions or leads rows")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def update_visitors(old: DataFrame, rows: DataFrame) -> DataFrame:
    """The visitors of both with their merged state, and the days that this revises (``UPDATED_SCHEMA``).

    The later visit and the later lead win. Stored states and new rows meet in one
    shuffle, so that no other step looks for the batch's visitors.
    """
    stored = old.select("visitor_id", F.struct("visit", "lead").alias("before"))
    both = (stored.unionByName(rows, allowMissingColumns=True)
            .groupBy("visitor_id").agg(F.max("visit").alias("_visit"), F.max("lead").alias("_lead"), F.max("before").alias("before")))
    merged = both.withColumns({"visit": F.greatest("_visit", "before.visit"), "lead": F.greatest("_lead", "before.lead")})
    changed = ~(F.col("visit").eqNullSafe(F.col("before.visit")) & F.col("lead").eqNullSafe(F.col("before.lead")))
    days = F.array_compact(F.array(*[F.when(F.col(v).isNotNull(), _day_part(F.col(f"{v}.visit_date"))) for v in ("before.visit", "visit")]))
    return merged.select("visitor_id", "visit", "lead", F.when(changed, days).alias("revised_days"))


def mart_from_visitors(visitors: DataFrame) -> DataFrame:
    """Attribution rows: visitors with a paid visit, the lead shown if at or after it."""
    qualifies = F.col("lead.created_at") >= F.col("visit.visit_date")
    lead_cols = [F.when(qualifies, F.col(f"lead.{f.name}")).alias(f.name)
                 for f in LEAD_STRUCT.fields]
    return (visitors.where(F.col("visit").isNotNull())
            .select("visitor_id", "visit.visit_date", "visit.utm_source",
                    "visit.utm_medium", "visit.utm_campaign", *lead_cols)
            .select(*MART_COLUMNS))


def _day_part(ts: Column) -> Column:
    return F.coalesce(F.to_date(ts).cast("string"), F.lit(NO_DAY))


class AttributionStore:
    """The stored attribution table and campaign-day report, updated per batch."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64,
                 rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.store = VersionedStore(spark, root)
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.rules = rules

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("visitor_id"), F.lit(self.buckets)).cast("string")

    # -- reading --------------------------------------------------------------

    def mart(self) -> DataFrame:
        """The current attribution table."""
        return self.store.read("mart", MART_SCHEMA)

    def report(self) -> DataFrame:
        """The current campaign-day performance, spend counted once."""
        return self.store.read("report", REPORT_SCHEMA)

    def visitors(self) -> DataFrame:
        return self.store.read("visitors", VISITORS_SCHEMA)

    # -- updating -------------------------------------------------------------

    def apply(self, batch: str, sessions: DataFrame | None = None,
              leads: DataFrame | None = None, vk_ads: DataFrame | None = None,
              ya_ads: DataFrame | None = None) -> bool:
        """Merge one batch of raw rows; returns False if ``batch`` was already applied.

        All four tables change in one commit. A failure before the commit leaves
        the store as it was, so the same call can simply be repeated.
        """
        if batch in self.store.committed_batches():
            return False
        store, spark = self.store, self.spark
        staged = []
        changed_days: set[str] = set()

        spend_rows = [a for a in (vk_ads, ya_ads) if a is not None]
        has_visitors = sessions is not None or leads is not None

        if has_visitors:
            rows = visitor_rows(sessions, leads, self.rules)
            touched = [r[0] for r in rows.select(self._bucket().alias(PART)).distinct().collect()]
            merged = update_visitors(store.read("visitors", VISITORS_SCHEMA, touched), rows)
            staged.append(store.stage("visitors", merged.withColumn(PART, self._bucket()),
                                      touched))
            if not set(staged[-1].present) <= set(touched):
                raise RuntimeError(f"the rows of batch {batch} changed while they were merged")
            updated = spark.read.schema(UPDATED_SCHEMA).parquet(staged[-1].path)
            changed_days |= {r[0] for r in updated.select(F.explode("revised_days")).distinct().collect()}

        if spend_rows:
            batch_spend = (spend_rows[0] if len(spend_rows) == 1
                           else spend_rows[0].unionByName(spend_rows[1]))
            per_key = (batch_spend.groupBy(*SPEND_KEY)
                       .agg(F.sum("daily_spent").alias("spent"))
                       .withColumn("batch", F.lit(batch))
                       .withColumn(PART, F.col("campaign_date").cast("string")))
            per_key = spark.read.parquet(write_run(per_key, f"{self.root}/staging/spend"))
            dates = [r[0] for r in per_key.select(PART).distinct().collect()]
            kept = store.read("spend", SPEND_SCHEMA, dates).where(F.col("batch") != batch)
            staged.append(store.stage(
                "spend", kept.withColumn(PART, F.col("campaign_date").cast("string"))
                .unionByName(per_key.select(*SPEND_SCHEMA.fieldNames(), PART)), dates))
            changed_days |= set(dates)

        days = sorted(changed_days)
        if has_visitors:
            others = store.read("visitors", VISITORS_SCHEMA, sorted(set(store.current("visitors")) - set(touched)))
            visitors = updated.select(*VISITORS_SCHEMA.fieldNames()).unionByName(others)
            day_mart = mart_from_visitors(visitors).where(_day_part(F.col("visit_date")).isin(days))
            staged.append(store.stage("mart", day_mart.withColumn(
                PART, _day_part(F.col("visit_date"))), days))
            day_mart = spark.read.schema(MART_SCHEMA).parquet(staged[-1].path).drop(PART)
        else:
            day_mart = store.read("mart", MART_SCHEMA, days)

        spend_tables = [s for s in staged if s.table == "spend"]
        untouched = [d for d in days if not spend_tables or d not in spend_tables[0].replaces]
        spend_now = store.read("spend", SPEND_SCHEMA, untouched)
        if spend_tables:
            spend_now = spend_now.unionByName(
                spark.read.schema(SPEND_SCHEMA).parquet(spend_tables[0].path).drop(PART))
        spend_once = spend_now.groupBy(*SPEND_KEY).agg(F.sum("spent").alias("total_cost"))

        report = campaign_performance_cost_once(day_mart, spend_once, self.rules)
        staged.append(store.stage("report", report.withColumn(
            PART, F.coalesce(F.col("visit_date"), F.lit(NO_DAY))), days))
        store.commit(batch, staged)
        return True
