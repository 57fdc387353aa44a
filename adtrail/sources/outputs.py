"""Writing reports as tables, one immutable folder per run.

Every write goes to a new ``run=<timestamp>-<id>`` folder under the report's
folder, and Spark marks a finished write with ``_SUCCESS``. Readers take the
newest finished run, so a rerun replaces what readers see without deleting
the earlier output, and a write that died half-way is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.session import checkpoint_root, new_run_id


def output_root(spark: SparkSession) -> str:
    """Where reports are written: ``adtrail.output.dir``, else under the checkpoint folder."""
    configured = spark.conf.get("adtrail.output.dir", None)
    return (configured or f"{checkpoint_root(spark)}/adtrail-output").rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def finished_runs(spark: SparkSession, folder: str) -> list[str]:
    """The finished run folders under ``folder``, oldest first."""
    fs, hpath, jvm = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    runs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            runs.append(status.getPath().toString())
    return sorted(runs)


def write_run(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet into a new run folder of ``folder``; return its path."""
    path = f"{folder.rstrip('/')}/run={new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def retire_earlier_runs(spark: SparkSession, path: str) -> None:
    """Hide the runs before ``path``, so that reading its parent folder gives this run's rows only.

    Nothing is deleted: Spark skips folders whose names begin with an underscore and hold no ``=``.
    """
    folder, _, name = path.rpartition("/")
    fs, _, jvm = _fs(spark, folder)
    for run in finished_runs(spark, folder):
        old = jvm.org.apache.hadoop.fs.Path(run)
        if old.getName() < name:
            fs.rename(old, jvm.org.apache.hadoop.fs.Path(old.getParent(), f"_{old.getName().replace('=', '-')}"))


def publish(spark: SparkSession, df: DataFrame, name: str,
            root: str | None = None) -> DataFrame:
    """Write ``df`` as the table ``name`` and return the written table.

    Reading the written files back cuts the lineage: later steps and retries
    start from the table, not from the raw inputs.
    """
    folder = f"{(root or output_root(spark))}/{name}"
    return spark.read.parquet(write_run(df, folder))


def read_current(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The newest finished run of the table ``name``."""
    folder = f"{(root or output_root(spark))}/{name}"
    runs = finished_runs(spark, folder)
    if not runs:
        raise FileNotFoundError(f"no finished run of {name} under {folder}")
    return spark.read.parquet(runs[-1])
