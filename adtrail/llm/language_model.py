"""Hashed maximum-entropy language model with words in classes.

The probability of a token is that of its class in its context, times that of its
group within the class in the same context, times the token's own within its group.
Classes are endings of words, and each is divided into groups by the words' hashes. Class and
group are each predicted by a softmax over hashed features of the tokens before: single words,
pairs, and for the class also endings further back (skips). The weight tables grow
with the corpus. Both are trained by gradient steps in all partitions of the corpus at
once, whose weights are then averaged by how often each was updated. Within a group, a
softmax with a constant feature alone has a closed solution, the token's smoothed
share, so it needs the corpus's counts only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.shared import arrow_rows, list_array, stored
from adtrail.llm.words import Words, hashed_words, mix

CLASSES = 24  # and as many groups in each
SKIPS = 4
SMOOTHING = 0.1
FREQUENT_TOKENS = 1 << 20
# Weight rows for hashed features, within what every task can hold.
LEAST_ROWS, MOST_ROWS = 1 << 14, 1 << 18
# So many partial models at most, each over more of the texts then, so that their sum stays small beside the corpus.
LEARNERS = 256
END = np.uint64(0x5DEECE66D1234567)
_WEIGHTS = np.dtype([("mean", np.float16, CLASSES), ("updates", np.float32)])
_LETTER = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _LETTER[_first : _last + 1] = True


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, group and first position per row of all tokens: the words of each text and one end.

    Groups are numbered through all classes, ``CLASSES`` in each. The end is a class of its own.
    """
    n = len(words.data)
    if len(words.hashes):
        last = np.maximum.accumulate(np.where(_LETTER[words.data], np.arange(n), -1))[words.ends - 1]
        last = np.where(last < words.starts, words.ends - 1, last)  # a word of punctuation
        folded = np.where((words.data >= 0x41) & (words.data <= 0x5A), words.data | 0x20, words.data).astype(np.uint64)
        before = np.where(last > words.starts, folded[last - 1], 0)
        classes = 1 + mix(folded[last] << np.uint64(8) | before) % np.uint64(CLASSES - 1)
        groups = (classes * np.uint64(CLASSES) + words.hashes % np.uint64(CLASSES)).astype(np.int64)
    else:
        groups = np.zeros(0, np.int64)
    ends = words.first[1:]
    return np.insert(words.hashes, ends, END), np.insert(groups, ends, 0), words.first + np.arange(len(words.first))


def contexts(hashes: np.ndarray, classes: np.ndarray, first: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What is before every token: weight rows of the hashed features for its class, those for its group, and the classes of the last ``SKIPS`` tokens.

    ``rows`` is a power of two. What lies before the text counts as its end.
    """
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))

    def back(values, k, outside):
        moved = np.full_like(values, outside)
        moved[k:] = values[: max(0, len(values) - k)]
        moved[place < k] = outside
        return moved

    def hashed(*features):
        return np.stack([mix(f) & np.uint64(rows - 1) for f in features]).astype(np.uint16 if rows <= 1 << 16 else np.uint32)

    one, two = back(hashes, 1, END), back(hashes, 2, END)
    pair, small = mix(one) + two, classes.astype(np.uint8)
    own = mix(classes + 1)
    return hashed(one, two + np.uint64(1), pair), hashed(one + own, pair + own), np.stack([back(small, k, 0) for k in range(1, SKIPS + 1)])


class Softmax:
    """Chances of ``CLASSES`` outcomes: one weight row per hashed feature, and first ``marks`` rows for features given as a matrix."""

    def __init__(self, rows: int, marks: int = 0) -> None:
        self.marks = marks
        self.weights = np.zeros((marks + rows, CLASSES), np.float32)
        self.squares = np.full(marks + rows, 1e-3, np.float32)
        self.updates = np.zeros(marks + rows, np.float32)

    def odds(self, hashed: np.ndarray, logits: np.ndarray) -> np.ndarray:
        """The chances, from ``logits`` without the hashed features."""
        table = self.weights[self.marks :]
        for rows in hashed:
            logits += table.take(rows, axis=0)
        np.exp(np.clip(logits, -80, 80, out=logits), out=logits)
        logits /= (logits @ np.ones(CLASSES, np.float32))[:, None]
        return logits

    def learn(self, hashed: np.ndarray, error: np.ndarray, rate: float) -> None:
        for feature in hashed:
            order = np.argsort(feature, kind="stable")
            ordered = feature[order]
            starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            times = np.diff(np.append(starts, len(error)))
            gradient = error.take(order[starts], axis=0)
            # Most features occur once in a batch; only those of the others are added up.
            several = times > 1
            if several.any():
                repeated = order[np.repeat(several, times)]
                gradient[several] = np.add.reduceat(error.take(repeated, axis=0), np.cumsum(times[several]) - times[several], axis=0)
            self.step(ordered[starts] + np.int64(self.marks), gradient, times, rate)

    def step(self, rows, gradient: np.ndarray, times: np.ndarray, rate: float) -> None:
        """A step that shrinks with a row's past gradients."""
        self.updates[rows] += times
        self.squares[rows] += np.einsum("ij,ij->i", gradient, gradient)
        gradient *= (rate / np.sqrt(self.squares[rows]))[:, None]
        self.weights[rows] -= gradient


class ContextModel:
    """Chances of a token's class in its context, and of its group within the class.

    ``sizes`` are the groups' shares of the corpus, a row for each class, from which the second softmax starts.
    """

    def __init__(self, rows: int, sizes: np.ndarray) -> None:
        self.rows, self.start = rows, np.log(sizes).astype(np.float32)
        self.of_class, self.of_group = Softmax(rows, SKIPS * CLASSES), Softmax(rows)

    def _batches(self, hashes: np.ndarray, groups: np.ndarray, first: np.ndarray, size: int = 4096):
        """For some tokens at a time: where they are, features and chances of their classes, and of their groups."""
        classes, inner = np.divmod(groups, CLASSES)
        for_class, for_group, recent = contexts(hashes, classes, first, self.rows)
        for at in range(0, len(groups), size):
            here = slice(at, at + size)
            own = classes[here], inner[here]
            marks = np.zeros((len(own[0]), SKIPS * CLASSES), np.float32)
            for k, before in enumerate(recent[:, here]):
                marks[np.arange(len(before)), before + np.int64(k * CLASSES)] = 1
            odds = self.of_class.odds(for_class[:, here], marks @ self.of_class.weights[: self.of_class.marks])
            yield here, own, marks, for_class[:, here], odds, for_group[:, here], self.of_group.odds(for_group[:, here], self.start.take(own[0], axis=0))

    def log10(self, hashes: np.ndarray, groups: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of every token's group."""
        out = np.zeros(len(groups))
        for here, own, _, _, of_class, _, of_group in self._batches(hashes, groups, first):
            each = np.arange(len(own[0]))
            out[here] = np.log10(np.maximum(of_class[each, own[0]], 1e-30)) + np.log10(np.maximum(of_group[each, own[1]], 1e-30))
        return out

    def learn(self, hashes: np.ndarray, groups: np.ndarray, first: np.ndarray, rate: float = 0.1) -> None:
        """One pass over the tokens in gradient steps."""
        for _, own, marks, for_class, of_class, for_group, of_group in self._batches(hashes, groups, first):
            each = np.arange(len(own[0]))
            of_class[each, own[0]] -= 1
            of_group[each, own[1]] -= 1
            self.of_class.step(slice(0, self.of_class.marks), marks.T @ of_class, marks.sum(axis=0), rate)
            self.of_class.learn(for_class, of_class, rate)
            self.of_group.learn(for_group, of_group, rate)

    def packed(self) -> np.ndarray:
        """All weights, with how often each row was updated."""
        out = np.zeros(len(self.of_class.weights) + len(self.of_group.weights), _WEIGHTS)
        out["mean"] = np.concatenate([self.of_class.weights, self.of_group.weights])
        out["updates"] = np.concatenate([self.of_class.updates, self.of_group.updates])
        return out

    def unpack(self, weights: np.ndarray) -> None:
        self.of_class.weights, self.of_group.weights = np.split(weights["mean"].astype(np.float32), [len(self.of_class.weights)])
        self.of_class.updates, self.of_group.updates = np.split(weights["updates"], [len(self.of_class.updates)])


def token_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``token`` (hash), its ``group`` and its count ``n`` over all texts, an end for each text included."""

    def make(batch):
        for words in hashed_words(batch[0]):
            hashes, groups, _ = tokens_of(words)
            hashes, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield {"token": hashes.view(np.int64), "group": groups[first], "n": counts}

    columns = {"token": pa.int64(), "group": pa.int32(), "n": pa.int64()}
    rows = texts.select(text_col).mapInArrow(lambda batches: arrow_rows(batches, columns, make), "token long, group int, n long")
    return rows.groupBy("token").agg(F.min("group").alias("group"), F.sum("n").alias("n"))


def weight_rows(tokens: int) -> int:
    """Rows for the hashed features of a corpus with so many tokens: a power of two that grows with their root, as a vocabulary does."""
    return min(MOST_ROWS, max(LEAST_ROWS, 1 << (4 * math.isqrt(tokens)).bit_length()))


def train_contexts(texts: DataFrame, rows: int, sizes: np.ndarray, text_col: str = "text", part_rows: int = 256) -> ContextModel:
    """Gradient steps over every text, in all partitions at once; then each weight row's average by its updates.

    The averages are formed by Spark, in two steps so that no task gets the weights of all partitions.
    """

    def learn(batches):
        model, seen = ContextModel(rows, sizes), 0
        for batch in batches:
            for words in hashed_words(batch[0]):
                model.learn(*tokens_of(words))
                seen = (seen + int(words.hashes[:1].sum())) % 1024
        if model.of_class.updates.any():
            weights = model.packed()
            parts = [weights[at : at + part_rows].tobytes() for at in range(0, len(weights), part_rows)]
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(parts)), pa.int32()), "share": pa.array([seen % 32] * len(parts), pa.int32()), "weights": parts})

    def average(found: pa.Table) -> pa.Table:
        total, updates = 0.0, 0.0
        for x in found["weights"]:
            weights = np.frombuffer(x.as_buffer(), _WEIGHTS)
            total = total + weights["mean"].astype(np.float64) * weights["updates"][:, None]
            updates = updates + weights["updates"].astype(np.float64)
        out = np.zeros(len(updates), _WEIGHTS)
        out["mean"], out["updates"] = total / np.maximum(1, updates)[:, None], updates
        return pa.table({"part": found["part"][:1], "share": pa.array([0], pa.int32()), "weights": [out.tobytes()]})

    schema = "part int, share int, weights binary"
    partial = texts.select(text_col).coalesce(LEARNERS).mapInArrow(learn, schema)
    found = partial.groupBy("part", "share").applyInArrow(average, schema).groupBy("part").applyInArrow(average, schema).toArrow().sort_by("part")["weights"]
    model = ContextModel(rows, sizes)
    if len(found):
        model.unpack(np.concatenate([np.frombuffer(x.as_buffer(), _WEIGHTS) for x in found]))
    return model


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Logarithms (base 10) of the probability of every text in ``docs``, learning from all of ``training``.

    Returns per row of ``docs`` the id, ``n_tokens`` (words and one end), ``n_known`` (of
    those that ``training`` has), ``train_tokens``, ``base_score`` (by the tokens' smoothed
    shares alone) and ``score`` (by the model). A null text is empty: its end alone.
    Without training texts every token is unknown. Other columns are not read.
    """
    counts = stored(token_counts(training, text_col))
    by_group = counts.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("different")).toArrow()
    sizes = np.full(CLASSES * CLASSES, SMOOTHING)
    sizes[by_group["group"].to_numpy()] += by_group["n"].to_numpy() + SMOOTHING * by_group["different"].to_numpy()
    total, different = int(by_group["n"].to_numpy().sum()), int(by_group["different"].to_numpy().sum())
    # The most frequent tokens go to every task; their number is bounded. All others are joined.
    frequent = counts.orderBy(F.desc("n"), "token").limit(FREQUENT_TOKENS).select("token", "n").toArrow().sort_by("token")
    model = train_contexts(training, weight_rows(total), sizes.reshape(CLASSES, CLASSES), text_col)
    shared = docs.sparkSession.sparkContext.broadcast((model, np.log10(sizes), frequent["token"].to_numpy(), frequent["n"].to_numpy()))
    kind = docs.schema[id_col].dataType.simpleString()
    scored = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _scorer(shared), f"id {kind}, n_tokens long, n_known long, own double, contexts double, rare array<long>")
    ).withColumn("row", F.monotonically_increasing_id())
    rare = (
        scored.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count("*").alias("times"))
        .join(counts.select("token", "n"), "token", "left")
        .groupBy("row").agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_own"),
        )
    )
    own = F.col("own") + F.coalesce("rare_own", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (own - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (different + 1)))).alias("base_score"), (own + F.col("contexts")).alias("score"),
    )


def _scorer(shared):
    """Per text: what frequent tokens and the contexts add to its score, and the tokens that are not frequent."""

    def score(batches):
        model, log_sizes, tokens, counts = shared.value
        log_counts = np.log10(counts + SMOOTHING)

        def make(batch):
            for words in hashed_words(batch["text"]):
                hashes, groups, first = tokens_of(words)
                hashes = hashes.view(np.int64)
                place = np.minimum(np.searchsorted(tokens, hashes), max(0, len(tokens) - 1))
                known = tokens[place] == hashes if len(tokens) else np.zeros(len(hashes), bool)
                own = np.zeros(len(hashes))
                own[known] = log_counts[place[known]]
                by_context = model.log10(hashes.view(np.uint64), groups, first) - log_sizes[groups]
                yield {
                    "id": batch["id"].slice(words.start_row, len(first) - 1), "n_tokens": np.diff(first), "n_known": np.add.reduceat(known.astype(np.int64), first[:-1]),
                    "own": np.add.reduceat(own, first[:-1]), "contexts": np.add.reduceat(by_context, first[:-1]),
                    "rare": list_array(hashes[~known], np.concatenate([[0], np.cumsum(~known)])[first]),
                }

        for batch in batches:
            columns = {"id": batch.schema.field("id").type, "n_tokens": pa.int64(), "n_known": pa.int64(), "own": pa.float64(), "contexts": pa.float64(), "rare": pa.list_(pa.int64())}
            yield from arrow_rows([batch], columns, make)

    return score


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents; a tenth of them, by checksum of the id, is held out from training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
