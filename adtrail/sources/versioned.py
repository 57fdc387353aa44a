"""Partitioned Parquet tables updated in place by atomic, multi-table commits.

Reports that are kept current (merged batches, streams) need an upsert: replace
some partitions of several tables at once, and never expose a half-done update.
Without a table format on the cluster, this store gives exactly that and no
more:

* data is written by Spark into a fresh folder per update and table,
  ``<root>/data/<table>/<run>/_part=<value>/``;
* an update becomes visible when a small JSON commit file is created under
  ``<root>/_commits/``; it names, per table, the new folder and the partitions
  it replaces (a replaced partition without data is now empty);
* readers replay the commits in order to find each partition's current folder.

An update that dies before its commit leaves only unreferenced folders, so a
retry starts again from the last commit. Nothing is ever deleted.

Every ``snapshot_every`` commits, the commit also records the full current
partition map of every table, so a reader applies only the commits after the
latest such snapshot. It still opens every commit file once, and keeps it in memory.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adtrail.session import new_run_id

PART = "_part"


@dataclass
class Staged:
    """Data written for one table, waiting for a commit."""

    table: str
    path: str
    replaces: list[str]
    present: list[str] = field(default_factory=list)


class VersionedStore:
    """A folder of tables, each partitioned by the string column ``_part``."""

    def __init__(self, spark: SparkSession, root: str, snapshot_every: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot_every = snapshot_every
        self._seen: dict[str, dict] = {}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    # -- commit log -----------------------------------------------------------

    def _commit_dir(self):
        return self._Path(f"{self.root}/_commits")

    def _read_json(self, path) -> dict:
        jvm = self.spark.sparkContext._jvm
        stream = self._fs.open(path)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return json.loads("".join(iter(reader.readLine, None)))
        finally:
            stream.close()

    def commits(self) -> list[dict]:
        """The commits to replay, oldest first: the latest snapshot and those after it."""
        d = self._commit_dir()
        if not self._fs.exists(d):
            return []
        names = sorted(st.getPath().getName() for st in self._fs.listStatus(d)
                       if st.getPath().getName().endswith(".json"))
        for name in names:
            if name not in self._seen:
                self._seen[name] = self._read_json(self._Path(d, name))
        ordered = [self._seen[n] for n in names]
        last_full = max((i for i, c in enumerate(ordered) if c.get("snapshot")), default=0)
        return ordered[last_full:]

    def _all_batches(self) -> set[str]:
        self.commits()
        return {c["batch"] for c in self._seen.values()}

    def committed_batches(self) -> set[str]:
        return self._all_batches()

    def _partition_maps(self) -> dict[str, dict[str, str | None]]:
        maps: dict[str, dict[str, str | None]] = {}
        for c in self.commits():
            if c.get("snapshot"):
                maps = {t: dict(m) for t, m in c["snapshot"].items()}
            for table, entry in c["tables"].items():
                present = set(entry["present"])
                parts = maps.setdefault(table, {})
                for p in entry["replaces"]:
                    parts[p] = f"{entry['path']}/{PART}={p}" if p in present else None
        return maps

    def current(self, table: str) -> dict[str, str | None]:
        """Each partition of ``table`` mapped to its folder (None when emptied)."""
        return dict(self._partition_maps().get(table, {}))

    # -- reading and writing --------------------------------------------------

    def read(self, table: str, schema: T.StructType,
             partitions: list[str] | None = None) -> DataFrame:
        """The current rows of ``table`` (only the given partitions, if any)."""
        current = self.current(table)
        keys = current if partitions is None else [p for p in partitions if p in current]
        paths = [current[p] for p in keys if current[p] is not None]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def stage(self, table: str, df: DataFrame, replaces: list[str]) -> Staged:
        """Write ``df`` (with a ``_part`` column) as the new content of ``replaces``."""
        path = f"{self.root}/data/{table}/run={new_run_id()}"
        df.write.mode("errorifexists").partitionBy(PART).parquet(path, compression="zstd")
        folder = self._Path(path)
        present = []
        if self._fs.exists(folder):
            for s in self._fs.listStatus(folder):
                name = s.getPath().getName()
                if s.isDirectory() and name.startswith(f"{PART}="):
                    present.append(name[len(PART) + 1:])
        return Staged(table, path, sorted(set(replaces)), present)

    def commit(self, batch: str, staged: list[Staged]) -> int:
        """Make the staged tables visible together; returns the commit's sequence number."""
        self.commits()
        seq = len(self._seen)
        record = {
            "seq": seq, "batch": batch,
            "tables": {s.table: {"path": s.path, "replaces": s.replaces,
                                 "present": sorted(set(s.present) & set(s.replaces))}
                       for s in staged},
        }
        if seq and seq % self.snapshot_every == 0:
            # The map as it was before this commit; this commit's tables apply on top.
            record["snapshot"] = self._partition_maps()
        body = json.dumps(record, ensure_ascii=False)
        # Written under another name first: a commit that appears is always complete.
        name = f"{seq:010d}-{new_run_id()}.json"
        target, unfinished = (self._Path(self._commit_dir(), n) for n in (name, f"_{name}.tmp"))
        out = self._fs.create(unfinished, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(unfinished, target):
            raise OSError(f"could not finish the commit {target}")
        return seq
