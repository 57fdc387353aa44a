"""Shared beginnings of conversations: how many have each, and what storing it once saves.

All conversations together form a tree: a node is a sequence of first turns that
some conversation begins with, below it are the sequences that go on from there. A node's
name is a 128-bit digest of its turns and their places, the exclusive or of one
hash per turn, so a long conversation's digests come from running totals over
parts of it.

Sums over subtrees are taken in shards of whole conversations. Every node belongs to
its smallest conversation, whose shard counts it; a shard's nodes get slots by a minimal
perfect hash of their digests, each slot keeping the digest to verify lookups. Counts are
scattered into flat arrays and added to the slot of the parent, deepest nodes
first. A node that many conversations share leaves each shard as one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.shared import stored
from adtrail.llm.turns import numbered_turns
from adtrail.llm.words import mix

# Turns of a conversation that stay together, and rows of a shard's arrays.
TURNS_A_PIECE = 4096
ROWS_A_SHARD = 1 << 19

NODE = ["node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation and number of first turns, with the digest of those turns and of all but the last.

    Columns: ``conv_id, depth, node_a, node_b, parent_a, parent_b, n_chars`` (of the last text). Depth 0 is the
    beginning that all share. ``conversations`` may name further conversations, which have no turns. Turns are ordered
    as in ``numbered_turns``; null roles and texts count as empty, rows without a conversation id are left out.
    """
    rows = numbered_turns(turns, conv_col, turn_col, role_col, text_col).select(
        "conv_id", F.col("position").alias("depth"), _piece("position").alias("piece"), F.length("text").cast("long").alias("n_chars"),
        F.xxhash64("position", "role", "text").alias("turn_a"), F.xxhash64(F.lit("second"), "text", "role", "position").alias("turn_b"),
    )
    rows = stored(rows)
    sides = ("a", "b")
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("conv_id", "piece").agg(*[F.bit_xor(f"turn_{s}").alias(f"all_{s}") for s in sides])
    before = before.select("conv_id", "piece", *[F.coalesce(F.bit_xor(f"all_{s}").over(earlier), F.lit(0)).alias(f"before_{s}") for s in sides])
    so_far = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumns({f"within_{s}": F.bit_xor(f"turn_{s}").over(so_far) for s in sides}).join(before, ["conv_id", "piece"])
    node = {s: F.col(f"within_{s}").bitwiseXOR(F.col(f"before_{s}")) for s in sides}
    found = found.select(
        "conv_id", "depth", *[node[s].alias(f"node_{s}") for s in sides], *[node[s].bitwiseXOR(F.col(f"turn_{s}")).alias(f"parent_{s}") for s in sides], "n_chars",
    )
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).alias("conv_id")))
    roots = ids.distinct().select("conv_id", F.lit(0).alias("depth"), *[F.lit(0).alias(c) for c in NODE], *[F.lit(None).cast("long").alias(c) for c in PARENT], F.lit(0).alias("n_chars"))
    return found.unionByName(roots)


def _piece(depth: str):
    return F.floor(F.col(depth) / TURNS_A_PIECE)


def prefix_ends(prefixes: DataFrame) -> DataFrame:
    """The node with which each conversation ends: ``conv_id, node_a, node_b``."""
    return prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("last")).select("conv_id", *[f"last.{c}" for c in NODE])


def prefix_tree(prefixes: DataFrame) -> DataFrame:
    """One row per node of the tree of ``conversation_prefixes``, which should be a stored table.

    Columns: ``node_a, node_b``; ``conv_id``, the smallest conversation that begins so; ``depth``;
    ``parent_conv_id``; ``n_convs``; ``n_ends`` (of them, those with no further turn); ``n_children``;
    ``n_leaves`` (nodes without children in the subtree) and ``saved_chars`` (over the subtree, the characters of
    each last turn times the conversations that need not store it again).
    """
    ends = prefix_ends(prefixes).groupBy(*NODE).agg(F.count("*").alias("n_ends"))
    nodes = stored(
        prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("depth", *PARENT, "n_chars")])
        .join(ends, NODE, "left").fillna(0, ["n_ends"])
    )
    place = ["conv_id", "depth", *NODE, *PARENT]
    owned = nodes.select(*place, (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_chars"))
    nothing = [F.lit(0).cast("long").alias(c) for c in _SUMS]
    rows = prefixes.select(*place, *nothing).unionByName(owned).unionByName(_from_later_pieces(prefixes, owned))
    pieces = rows.withColumn("piece", _piece("depth")).repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece")
    sums = pieces.mapInArrow(_subtree_sums, ", ".join(f"{c} long" for c in (*NODE, *_SUMS)))
    children = nodes.where("depth > 0").select(*[F.col(p).alias(c) for p, c in zip(PARENT, NODE, strict=True)], F.lit(1).alias("n_children"))
    below = sums.unionByName(children, allowMissingColumns=True).groupBy(*NODE).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*_SUMS, "n_children")])
    parents = nodes.select(*[F.col(c).alias(p) for p, c in zip(PARENT, NODE, strict=True)], F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop("n_chars").join(below, NODE).join(parents, PARENT, "left").drop(*PARENT)


_SUMS = ("n_leaves", "saved_chars")


def _from_later_pieces(prefixes: DataFrame, owned: DataFrame) -> DataFrame:
    """What the later pieces of a long conversation add to the last node of each piece."""
    long_ones = F.col("depth") >= TURNS_A_PIECE
    first = prefixes.where(long_ones & (F.col("depth") % TURNS_A_PIECE == 0)).select("conv_id", _piece("depth").alias("piece"), *PARENT)
    sums = owned.where(long_ones).select("conv_id", _piece("depth").alias("piece"), *_SUMS)
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("piece"))
    return (
        first.unionByName(sums, allowMissingColumns=True).groupBy("conv_id", "piece")
        .agg(*[F.max(p).alias(c) for p, c in zip(PARENT, NODE, strict=True)], *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _SUMS])
        .select("conv_id", (F.col("piece") * TURNS_A_PIECE - 1).alias("depth"), *NODE, *[F.lit(None).cast("long").alias(p) for p in PARENT], *[F.sum(c).over(onwards).alias(c) for c in _SUMS])
    )


class NodeTable:
    """Slots 0 to n-1 for n distinct digests, without gaps and without storing where a digest went.

    Each level hashes the digests left over into twice as many places; those alone in
    theirs stay, the others go on to the next level. A slot is the number of taken
    places before it. The digest kept in a slot tells others from those of the table.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed = 0
        while len(a):
            at = self._places(a, b, 2 * len(a) + 1, len(self._levels))
            taken = np.bincount(at, minlength=2 * len(a) + 1) == 1
            slots = placed + np.cumsum(taken) - 1
            alone = taken[at]
            self.a[slots[at[alone]]], self.b[slots[at[alone]]] = a[alone], b[alone]
            self._levels.append((taken, slots))
            placed += int(alone.sum())
            a, b = a[~alone], b[~alone]

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, size: int, level: int) -> np.ndarray:
        mixed = mix(mix(a.view(np.uint64) + np.uint64(level)) ^ b.view(np.uint64))
        return (mixed % np.uint64(size)).astype(np.int64)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 if the table does not have it."""
        found, left = np.full(len(a), -1), np.arange(len(a))
        for level, (taken, slots) in enumerate(self._levels):
            at = self._places(a[left], b[left], len(taken), level)
            here = taken[at]
            found[left[here]] = slots[at[here]]
            left = left[~here]
        known = found >= 0
        known[known] = (self.a[found[known]] == a[known]) & (self.b[found[known]] == b[known])
        return np.where(known, found, -1)


def subtree_sums(node: np.ndarray, parent: np.ndarray, depth: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct digests of ``node`` and the sums of ``values`` over their subtrees.

    Rows are nodes, repeated ones add up; ``node`` and ``parent`` have two columns of digests. A row whose
    depth is a multiple of ``TURNS_A_PIECE`` passes nothing on.
    """
    order = np.lexsort((-parent[:, 0], node[:, 1], node[:, 0]))
    first = np.ones(len(order), bool)
    first[1:] = (node[order[1:]] != node[order[:-1]]).any(axis=1)
    table = NodeTable(node[order[first], 0], node[order[first], 1])
    slots = table.slots(node[:, 0], node[:, 1])
    sums = np.zeros((len(table.a), values.shape[1]), np.int64)
    np.add.at(sums, slots, values)
    above, level = np.full(len(sums), -1), np.zeros(len(sums), np.int64)
    level[slots] = depth
    inner = depth % TURNS_A_PIECE != 0
    up = table.slots(parent[inner, 0], parent[inner, 1])
    np.maximum.at(above, slots[inner], up)
    deepest = np.argsort(-level, kind="stable")
    deepest = deepest[above[deepest] >= 0]
    for same in np.split(deepest, np.flatnonzero(np.diff(level[deepest])) + 1):
        np.add.at(sums, above[same], sums[same])
    return np.stack([table.a, table.b], axis=1), sums


def _subtree_sums(batches):
    """Sums of shards of about ``ROWS_A_SHARD`` rows; a conversation's piece is never divided."""
    columns = [*NODE, *PARENT, "depth", *_SUMS]

    def shard(rows: np.ndarray) -> pa.RecordBatch:
        nodes, sums = subtree_sums(rows[:, :2], rows[:, 2:4], rows[:, 4], rows[:, 5:])
        used = sums.any(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(c[used]) for c in (*nodes.T, *sums.T)], names=[*NODE, *_SUMS])

    held, n = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch[c].fill_null(0).cast(pa.int64()).to_numpy() for c in columns], axis=1)
        if n >= ROWS_A_SHARD:
            keys = [batch[c].to_pylist() for c in ("conv_id", "piece")]
            new = next((i for i, key in enumerate(zip(*keys, strict=True)) if key != last), None)
            if new is not None:
                yield shard(np.concatenate([*held, rows[:new]]))
                held, n, rows = [], 0, rows[new:]
        held.append(rows)
        n += len(rows)
        last = tuple(batch[c][-1].as_py() for c in ("conv_id", "piece"))
    if n:
        yield shard(np.concatenate(held))
