"""Near duplicates by fast similarity sketches, banding and exact verification.

1. Every text becomes the set of its word shingles. Texts with the same set form
   one class, so copies cost one row each from here on.
2. A sketch has a fixed number of coordinates. In each round every shingle is
   thrown into one coordinate, which keeps the smallest value; rounds go on until
   none is empty, and after as many rounds as there are coordinates each round
   serves one fixed coordinate, so all of them fill.
3. Classes that agree in all coordinates of a band may be similar; chains of
   such classes form a family.
4. Inside each family all pairs are verified on the full sets, in blocks of
   bounded size. A block returns the edges of a spanning forest, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.shared import KeyFilter, arrow_rows, connected_components, list_array, stored
from adtrail.llm.words import hashed_words, mix, shingle_hashes

BANDS = 30
BAND_ROWS = 4
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1_000_000


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of ``min_percent`` or more.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id reachable over links) and ``kept``
    (whether the row has that id). A text of fewer words than a shingle is one
    shingle; a text without words, or null, has none and is linked with nothing.
    A null id is never linked. Rows that repeat an id count as one document
    whose links are those of all its rows. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = stored(docs.mapInArrow(_sketcher(shingle_words), "id long, n_shingles long, mark_a long, mark_b long, bands array<long>"))
    marks = ["n_shingles", "mark_a", "mark_b"]
    classes = sketched.where("n_shingles > 0 and id is not null").groupBy(marks).agg(F.min("id").alias("class"), F.min_by("bands", "id").alias("bands"))
    links = _links(docs, stored(classes), shingle_words, min_percent)
    same = sketched.where("n_shingles > 0 and id is not null").join(classes.select(*marks, "class"), marks).select("id", "class")
    components = connected_components(same.where("id != class").unionByName(links.toDF("id", "class")))
    return (
        sketched.join(components, F.col("id") == F.col("node"), "left")
        .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
        .withColumnRenamed("id", id_col)
    )


def _links(docs: DataFrame, classes: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Edges that connect the same classes as all pairs of similar sets do."""
    bands = classes.select("class", F.posexplode("bands").alias("band", "value"))
    buckets = bands.groupBy("band", "value").agg(F.min("class").alias("low"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(bands.join(buckets.drop("n"), ["band", "value"]).where("class != low").select("class", "low"))
    families = stored(families.unionByName(families.select(F.col("component").alias("node"), "component").distinct()))
    step = -math.log(min_percent / 100)
    members = (
        families.join(classes.select(F.col("class").alias("node"), "n_shingles", "mark_a", "mark_b"), "node")
        .withColumn("size_step", F.floor(F.log("n_shingles") / F.lit(step)).cast("int"))
    )
    cells = stored(_cells(members))
    chosen = KeyFilter(families.select(F.xxhash64("node")))
    sets = docs.where("id is not null").withColumn("hash", F.xxhash64("id")).mapInArrow(
        _shingle_sets(shingle_words, chosen), "node long, n_shingles long, mark_a long, mark_b long, shingles array<long>"
    )
    # Repeated rows of a document have the same set; it is compared once.
    marks = ["node", "n_shingles", "mark_a", "mark_b"]
    sets = sets.groupBy(marks).agg(F.first("shingles").alias("shingles"))
    return (
        cells.join(sets, marks)
        .select("component", "cell", "node", "shingles")
        .groupBy("component", "cell")
        .applyInArrow(_forest(min_percent), "a long, b long")
    )


def _cells(members: DataFrame) -> DataFrame:
    """Every member of a family with each cell, a pair of blocks, that it is compared in.

    Sets can only be similar if their sizes are within one step of each other,
    so blocks hold one size step each and meet only their neighbours. A family
    that fits into one block is one cell.
    """
    whole = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("volume"))
    fits = (F.col("n") <= BLOCK_TEXTS) & (F.col("volume") <= BLOCK_SHINGLES)
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("volume") / BLOCK_SHINGLES)).cast("int")
    keys = ["node", "component", "n_shingles", "mark_a", "mark_b"]
    small = members.join(whole.where(fits).select("component"), "component").select(*keys, F.lit("all").alias("cell"))
    steps = members.groupBy("component", "size_step").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("volume")).withColumn("blocks", blocks)
    steps = steps.join(whole.where(~fits).select("component"), "component").groupBy("component").agg(
        F.map_from_entries(F.collect_list(F.struct("size_step", "blocks"))).alias("blocks")
    )
    own = F.expr("concat(lpad(size_step, 5, '0'), '-', lpad(pmod(xxhash64(node), blocks[size_step]), 9, '0'))")
    others = F.expr(
        "flatten(transform(filter(array(size_step - 1, size_step, size_step + 1), s -> map_contains_key(blocks, s)),"
        " s -> transform(sequence(0, blocks[s] - 1), k -> concat(lpad(s, 5, '0'), '-', lpad(k, 9, '0')))))"
    )
    large = members.join(steps, "component").withColumn("own", own).withColumn("other", F.explode(others))
    return small.unionByName(large.select(*keys, F.concat_ws("/", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))


def _distinct(shingles: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((shingles, rows))
    shingles, rows = shingles[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return shingles[new], rows[new]


def _marks(shingles: np.ndarray, rows: np.ndarray, n_rows: int) -> dict[str, np.ndarray]:
    """Size and a 128-bit fingerprint of every row's set."""
    first = np.searchsorted(rows, np.arange(n_rows + 1))
    out = {"n_shingles": np.diff(first)}
    for name, seed in (("mark_a", 0x51), ("mark_b", 0xA7)):
        sums = np.zeros(len(rows) + 1, np.uint64)
        np.cumsum(mix(shingles ^ np.uint64(seed)), out=sums[1:])
        out[name] = (sums[first[1:]] - sums[first[:-1]]).view(np.int64)
    return out


def similarity_sketches(shingles: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Sketches of ``size`` coordinates, one line per row; rows without shingles keep the largest value throughout."""
    empty = np.iinfo(np.uint64).max
    sketch = np.full(n_rows * size, empty, np.uint64)
    low_bits = np.uint64((1 << 55) - 1)
    for turn in range(2 * size):
        thrown = mix(shingles + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        place = (thrown >> np.uint64(40)).astype(np.int64) % size if turn < size else turn - size
        np.minimum.at(sketch, rows * size + place, (thrown & low_bits) | np.uint64(turn << 55))
        open_rows = (sketch.reshape(n_rows, size) == empty).any(axis=1)
        going_on = open_rows[rows]
        if not going_on.any():
            break
        shingles, rows = shingles[going_on], rows[going_on]
    return sketch.reshape(n_rows, size)


def _sketcher(shingle_words: int):
    columns = {"id": pa.int64(), "n_shingles": pa.int64(), "mark_a": pa.int64(), "mark_b": pa.int64(), "bands": pa.list_(pa.int64())}

    def make(batch):
        for words in hashed_words(batch["text"]):
            n = len(words.first) - 1
            shingles, rows = _distinct(*shingle_hashes(words, shingle_words))
            parts = similarity_sketches(shingles, rows, n, BANDS * BAND_ROWS).reshape(n, BANDS, BAND_ROWS)
            bands = np.zeros((n, BANDS), np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands ^ parts[:, :, k])
            yield _marks(shingles, rows, n) | {
                "id": batch["id"].slice(words.start_row, n), "bands": list_array(bands.view(np.int64).ravel(), np.arange(n + 1) * BANDS),
            }

    return lambda batches: arrow_rows(batches, columns, make)


def _shingle_sets(shingle_words: int, chosen: KeyFilter):
    columns = {"node": pa.int64(), "n_shingles": pa.int64(), "mark_a": pa.int64(), "mark_b": pa.int64(), "shingles": pa.list_(pa.int64())}

    def make(batch):
        batch = batch.filter(pa.array(chosen.may_have(batch["hash"].to_numpy())))
        for words in hashed_words(batch["text"]):
            n = len(words.first) - 1
            shingles, rows = _distinct(*shingle_hashes(words, shingle_words))
            yield _marks(shingles, rows, n) | {
                "node": batch["id"].slice(words.start_row, n), "shingles": list_array(shingles.view(np.int64), np.searchsorted(rows, np.arange(n + 1))),
            }

    return lambda batches: arrow_rows(batches, columns, make)


def _forest(min_percent: int):
    """For one cell: an edge from every set to the smallest id that similar sets connect it with."""

    def forest(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        nodes, sets = cell["node"].to_numpy(), cell["shingles"].combine_chunks()
        sizes, flat = sets.value_lengths().to_numpy(), sets.flatten().to_numpy()
        _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
        common = count[column] > 1
        rows, column = np.repeat(np.arange(len(nodes)), sizes)[common], (np.cumsum(count > 1) - 1)[column[common]]
        order = np.argsort(column, kind="stable")
        rows, column = rows[order], column[order]
        overlap = np.zeros((len(nodes), len(nodes)), np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, (first, first + 4096))
            present = np.zeros((len(nodes), 4096), np.float32)
            present[rows[a:b], column[a:b] - first] = 1
            overlap += present @ present.T
        overlap = overlap.astype(np.int64)
        linked = 100 * overlap >= min_percent * (sizes[:, None] + sizes - overlap)
        label = np.arange(len(nodes))
        while True:
            lower = np.where(linked, label, len(nodes)).min(axis=1, initial=len(nodes))
            lower = np.minimum(label, lower)[np.minimum(label, lower)]
            if (lower == label).all():
                break
            label = lower
        moved = label != np.arange(len(nodes))
        return pa.table({"a": nodes[moved], "b": nodes[label[moved]]})

    return forest


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among all documents: five-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), min_percent=85)
