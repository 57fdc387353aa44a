"""Nearest vectors by inner product with a robust-pruned directed graph per shard.

Points are added to a shard's graph in batches. A greedy search proposes
neighbours; pruning keeps a near one only if no kept one is much nearer to it,
so edges point in different directions. Queries search every shard with a beam, and
the shards' answers are merged. The largest inner product becomes the smallest
distance when every vector gets one more component that makes all equally long.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.shared import stored

DEGREE = 32
BEAM = 64
QUERY_BEAM = 128
RELAXATION = 1.2
SHARD_VECTORS = 50_000
LEAST_SHARDS = 8
QUERY_BLOCK = 20_000


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int = BEAM, entry: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """For every query the ``beam`` nearest points that a greedy search meets, nearest first, with their distances; -1 where there are fewer."""
    lengths = np.einsum("ij,ij->i", points, points)
    ids = np.full((len(queries), beam), -1)
    distances = np.full((len(queries), beam), np.inf, np.float32)
    ids[:, 0], distances[:, 0] = entry, lengths[entry] - 2 * queries @ points[entry]
    expanded = np.zeros(ids.shape, bool)
    going = np.arange(len(queries))
    while len(going):
        open_distances = np.where(expanded[going], np.inf, distances[going])
        best = open_distances.argmin(axis=1)
        more = np.isfinite(open_distances[np.arange(len(going)), best])
        going, best = going[more], best[more]
        expanded[going, best] = True
        near = edges[ids[going, best]]
        far = (near < 0) | (near[:, :, None] == ids[going][:, None, :]).any(axis=2)
        new = lengths[near] - 2 * np.matmul(points[near], queries[going][:, :, None])[:, :, 0]
        new[far] = np.inf
        all_distances = np.concatenate([distances[going], new], axis=1)
        order = np.argsort(all_distances, axis=1, kind="stable")[:, :beam]
        distances[going] = np.take_along_axis(all_distances, order, axis=1)
        ids[going] = np.where(np.isfinite(distances[going]), np.take_along_axis(np.concatenate([ids[going], near], axis=1), order, axis=1), -1)
        expanded[going] = np.take_along_axis(np.concatenate([expanded[going], np.zeros(near.shape, bool)], axis=1), order, axis=1)
    return ids, distances + np.einsum("ij,ij->i", queries, queries)[:, None].astype(np.float32)


def robust_prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int = DEGREE, relaxation: float = RELAXATION) -> np.ndarray:
    """At most ``degree`` diverse neighbours for each of the points ``own``; candidates are filled up with -1."""
    out = np.full((len(own), degree), -1)
    for at in range(0, len(own), 512):
        ids = candidates[at : at + 512]
        here = points[own[at : at + 512]]
        near = points[ids]
        to_own = ((near - here[:, None]) ** 2).sum(axis=2)
        ordered = np.sort(ids, axis=1)
        order = np.argsort(ids, axis=1, kind="stable")
        twice = np.zeros(ids.shape, bool)
        np.put_along_axis(twice, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], axis=1)
        to_own[(ids < 0) | twice | (ids == own[at : at + 512, None])] = np.inf
        lengths = np.einsum("ijk,ijk->ij", near, near)
        between = lengths[:, :, None] + lengths[:, None] - 2 * near @ near.transpose(0, 2, 1)
        row, left = np.arange(len(ids)), to_own.copy()
        for k in range(degree):
            chosen = left.argmin(axis=1)
            some = np.isfinite(left[row, chosen])
            if not some.any():
                break
            out[at : at + 512][some, k] = ids[row, chosen][some]
            left[some[:, None] & (relaxation**2 * between[row, chosen] <= to_own)] = np.inf
            left[row, chosen] = np.inf
    return out


def build_graph(points: np.ndarray) -> np.ndarray:
    """Neighbours of every point, filled up with -1. Point 0 is the entry and should be near the middle."""
    edges = np.full((len(points), DEGREE), -1)
    done = 1
    while done < len(points):
        new = np.arange(done, min(len(points), done + max(1, min(done, 2048))))
        proposed, _ = beam_search(points, edges, points[new])
        edges[new] = robust_prune(points, new, proposed)
        # The way back: each neighbour chooses again among its own and the new ones, the nearest of them first.
        source, target = np.repeat(new, DEGREE), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((((points[source] - points[target]) ** 2).sum(axis=1), target))
        source, target = source[order], target[order]
        changed, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        back = np.full((len(changed), 2 * DEGREE), -1)
        fits = place < back.shape[1]
        back[np.repeat(np.arange(len(changed)), counts)[fits], place[fits]] = source[fits]
        edges[changed] = robust_prune(points, changed, np.concatenate([edges[changed], back], axis=1))
        done = int(new[-1]) + 1
    return edges


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _build_shard(longest: float):
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = _matrix(rows["vector"])
        rest = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
        points = np.hstack([vectors, rest[:, None]]).astype(np.float32)
        # In a random but fixed order, after the point in the middle.
        order = np.random.default_rng(1).permutation(np.argsort(rows["node"].to_numpy()))
        middle = ((points[order] - points.mean(axis=0)) ** 2).sum(axis=1).argmin()
        order[[0, middle]] = order[[middle, 0]]
        return rows.iloc[order].assign(place=np.arange(len(rows)), edges=list(build_graph(points[order])))[["shard", "place", "node", "ids", "vector", "edges"]]

    return build


def _search_shard(longest: float, k: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = index.sort_values("place")
        vectors, asked = _matrix(index["vector"]), _matrix(queries["vector"])
        points = np.hstack([vectors, np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))[:, None]]).astype(np.float32)
        edges, own, copies = np.stack(index["edges"].to_numpy()), queries["query_id"].to_numpy(), index["ids"].to_numpy()
        found = []
        for at in range(0, len(asked), 1024):
            part = asked[at : at + 1024]
            ids, _ = beam_search(points, edges, np.hstack([part, np.zeros((len(part), 1))]).astype(np.float32), max(QUERY_BEAM, 2 * k))
            scores = np.where(ids >= 0, np.einsum("ijk,ik->ij", vectors[ids], part), -np.inf)
            best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            for i, places in enumerate(best):
                places = places[ids[i, places] >= 0]
                near = copies[ids[i, places]]
                found.append(pd.DataFrame({"query_id": own[at + i], "vec_id": np.concatenate(near), "score": np.repeat(scores[i, places], [len(x) for x in near])}))
        rows = pd.concat(found)
        rows = rows[rows["query_id"] != rows["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return rows.groupby("query_id").head(k)

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner product found, except itself.

    Returns ``query_id, rank`` (from 1)``, vec_id, score``; equal scores are ordered by id.
    Vectors that are null, zero, of another length than most, or that hold null or
    non-finite components take no part, nor do rows without an id. Equal vectors are one point of the graph, which
    keeps the smallest ``k + 1`` ids, all that an answer can have. A repeated id counts once for each different vector.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)

    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).distinct()

    rows = usable(vectors)
    usual = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(F.expr("aggregate(vector, 0D, (a, x) -> a + x * x)")).alias("longest")).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    longest = float(np.sqrt(usual["longest"]))
    shards = max(LEAST_SHARDS, -(-usual["n"] // SHARD_VECTORS))
    first = Window.partitionBy("vector").orderBy("id")
    points = (
        rows.where(F.size("vector") == usual["size"]).withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    )
    index = stored(points.groupBy("shard").applyInPandas(_build_shard(longest), "shard int, place int, node long, ids array<long>, vector array<double>, edges array<int>"))
    asked = usable(queries).where(F.size("vector") == usual["size"]).select(F.col("id").alias("query_id"), "vector")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block")
    asked = asked.select("*", block).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = (
        index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("shard", "block")
        .cogroup(asked.groupBy("shard", "block")).applyInPandas(_search_shard(longest, k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, among all."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
