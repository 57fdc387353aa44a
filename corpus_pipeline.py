"""From raw documents to packed training sequences, in five stages.

Each stage is a function of a Spark session, the documents so far and the folder
of the tables, and returns the documents that go on; the last returns sequences.
``run`` writes every stage's result to the shared checkpoint folder, so a
lost executor costs no more than its part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.decontamination import benchmark_overlap
from adtrail.llm.language import UNDETERMINED, identify_language, learn_languages
from adtrail.llm.near_duplicates import near_duplicates
from adtrail.llm.packing import default_tokenizer, packed_sequences
from adtrail.llm.surrogates import replace_personal_data, surrogate_key
from adtrail.operators.stored import free_name, split_by_keys, stored


def in_a_known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops texts without a letter, and those in which no language has at least half of the probability.

    As the first stage it also sets the session's Arrow batches to fewer rows, since whole texts are long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    language, score = free_name(docs, "lang_pred"), free_name(docs, "lang_score")
    found = identify_language(docs, learn_languages(docs), lang_as=language, score_as=score)
    return found.where((F.col(language) != UNDETERMINED) & (F.col(score) >= 0.5)).drop(language, score)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones. Repeated rows of a document count once."""
    groups = stored(near_duplicates(docs))
    dropped = groups.where("not kept").select("doc_id").distinct()
    doubtful, kept = split_by_keys(docs, F.xxhash64(F.col("doc_id").cast("long")), dropped.select(F.xxhash64("doc_id")))
    kept = kept.unionByName(doubtful.join(dropped, "doc_id", "left_anti").select(docs.columns))
    repeated = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents of which a twentieth or more are passages of benchmark items."""
    overlap = benchmark_overlap(docs, spark.read.parquet(f"{tables}/benchmark.parquet"), hash_col="text_hash")
    found_id, text_hash = free_name(docs, "found_id"), free_name(docs, "text_hash")
    found = overlap.where("contaminated").select("doc_id", "text_hash").distinct().toDF(found_id, text_hash)
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(found_id)) & (F.xxhash64("text") == F.col(text_hash)), "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces personal data by surrogates, made with the secret ``spark.adtrail.surrogateKey`` or a new one."""
    return replace_personal_data(docs, surrogate_key(spark)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def in_training_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096."""
    return packed_sequences(docs, default_tokenizer())


STAGES = [
    ("language", in_a_known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("personal_data", without_personal_data),
    ("packing", in_training_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables))
    return docs
