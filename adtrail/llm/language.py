"""Language identification with a convolutional network over bytes.

Filters of several widths slide over fixed-length windows of the text; each
filter's largest response in a window goes into a softmax over the languages. The
network is trained in numpy on a bounded sample of labelled texts and then
applied to every window of every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.words import row_chunks

WINDOW_BYTES = 256
WIDTHS = (2, 4, 6)
FILTERS = 16
SYMBOLS = 64
BLANK = 26
UNDETERMINED = "und"


def _symbols() -> np.ndarray:
    """Bytes as 64 symbols: letters without case, blanks, digits, marks, and UTF-8 lead and continuation bytes in classes."""
    table = np.full(256, 28, np.uint8)
    for letter in range(26):
        table[[0x41 + letter, 0x61 + letter]] = letter
    table[:0x21] = BLANK
    table[0x30:0x3A] = 27
    table[0x80:0xC0] = 40 + np.arange(64) % 24
    for symbol, first in enumerate((0xC0, 0xC4, 0xCC, 0xD0, 0xD6, 0xE0, 0xE1, 0xE3, 0xE4, 0xEA, 0xEE)):
        table[first:] = 29 + symbol
    return table


@dataclass
class ByteNetwork:
    """``filters[w][k, s]`` is the response of all filters of width ``w`` to symbol ``s`` at place ``k``."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def _pooled(self, symbols: np.ndarray) -> np.ndarray:
        """Largest response of every filter in each window; ``symbols`` has one window per column."""
        codes = symbols[:-1].astype(np.int32) * SYMBOLS + symbols[1:]
        best = []
        for width, weights in self.filters.items():
            places = WINDOW_BYTES - width + 1
            total = 0
            for k in range(0, width, 2):
                pair = (weights[k][:, None] + weights[k + 1][None]).reshape(SYMBOLS * SYMBOLS, -1)
                total = total + pair[codes[k : k + places]]
            best.append(total.max(axis=0))
        return np.concatenate(best, axis=1)

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        logits = np.maximum(self._pooled(symbols) + self.bias, 0) @ self.out + self.out_bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def windows_of(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of consecutive texts, one per column and filled up with blanks; the row and the bytes of each."""
    counts = np.maximum(1, -(-np.diff(offsets) // WINDOW_BYTES))
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW_BYTES
    sizes = np.minimum(WINDOW_BYTES, offsets[rows + 1] - starts)
    padded = np.concatenate([_symbols()[data], np.full(WINDOW_BYTES, BLANK, np.uint8)])
    places = np.arange(WINDOW_BYTES)[:, None]
    return np.where(places < sizes, padded[starts + places], np.uint8(BLANK)), rows, sizes


def train_network(texts: pa.Array, labels: list[str], epochs: int = 8, seed: int = 1) -> ByteNetwork:
    """Fit the network with Adam. Half of the windows are cut short, so that short texts are known too."""
    rng = np.random.default_rng(seed)
    parts = [(windows_of(offsets, data), row) for row, offsets, data in row_chunks(texts)]
    symbols = np.concatenate([w[0] for w, _ in parts], axis=1)
    languages = sorted(set(labels))
    known = np.array([languages.index(x) for x in labels])
    target = np.concatenate([known[w[1] + row] for w, row in parts])
    symbols, target = symbols[:, (s := np.concatenate([w[2] for w, _ in parts]) > 0)], target[s]
    net = ByteNetwork(
        languages, {w: rng.normal(0, 0.3, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(FILTERS * len(WIDTHS), np.float32), rng.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [*net.filters.values(), net.bias, net.out, net.out_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    balance = len(target) / (len(languages) * np.maximum(1, np.bincount(target, minlength=len(languages))))
    step = 0
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(target)), max(1, len(target) // 64)):
            step += 1
            seen = symbols[:, chosen].copy()
            cut = np.where(rng.random(len(chosen)) < 0.5, rng.integers(12, WINDOW_BYTES, len(chosen)), WINDOW_BYTES)
            seen[np.arange(WINDOW_BYTES)[:, None] >= cut] = BLANK
            for w, g, (m, v) in zip(weights, _gradients(net, seen, target[chosen], balance), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def _gradients(net: ByteNetwork, symbols: np.ndarray, target: np.ndarray, balance: np.ndarray) -> list[np.ndarray]:
    n = len(target)
    pooled, where = [], []
    for width, weights in net.filters.items():
        total = sum(weights[k][symbols[k : WINDOW_BYTES - width + 1 + k]] for k in range(width))
        where.append(total.argmax(axis=0))
        pooled.append(np.take_along_axis(total, where[-1][None], axis=0)[0])
    before = np.concatenate(pooled, axis=1) + net.bias
    hidden = np.maximum(before, 0)
    logits = hidden @ net.out + net.out_bias
    error = np.exp(logits - logits.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(n), target] -= 1
    error *= (balance[target] / n)[:, None]
    back = (error @ net.out.T) * (before > 0)
    out = []
    for i, (width, weights) in enumerate(net.filters.items()):
        gradient = np.zeros_like(weights)
        own = back[:, i * FILTERS : (i + 1) * FILTERS]
        for k in range(width):
            np.add.at(gradient[k], (symbols[where[i] + k, np.arange(n)[:, None]], np.arange(FILTERS)), own)
        out.append(gradient)
    return [*out, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 400, text_chars: int = 2000) -> ByteNetwork | None:
    """Train on at most ``texts_per_language`` passages of ``text_chars`` characters for each language.

    Copies of a text count once. Rows without a text or a language teach nothing; without any other row there is no network.
    """
    text, lang = F.col(text_col), F.col(lang_col)
    order = F.xxhash64(text)
    first = 1 + F.pmod(order, F.greatest(F.lit(1), F.length(text) - text_chars))
    passages = labelled.where(lang.isNotNull() & text.rlike(r"\p{L}")).select(
        lang.alias("lang"), order.alias("order"), text.substr(first.cast("int"), F.lit(text_chars)).alias("text")
    )
    chosen = (
        passages.select("lang", "order").distinct()
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
        .where(F.col("n") <= texts_per_language).drop("n")
    )
    rows = passages.join(F.broadcast(chosen), ["lang", "order"]).groupBy("lang", "order").agg(F.first("text").alias("text")).orderBy("lang", "order").toArrow()
    return train_network(rows["text"], rows["lang"].to_pylist()) if rows.num_rows else None


def identify_language(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text", lang_as: str = "lang_pred", score_as: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with the language (``lang_as``) and its score (``score_as``).

    The score is the mean probability of the language over all windows of the
    whole text, weighted by their bytes. A text that is null or has no letter, and
    any text if there is no network, is ``und`` with score 0. Existing columns of
    these names are replaced.
    """
    docs = docs.drop(lang_as, score_as)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches):
        net = shared.value
        for batch in batches:
            texts = batch[text_col]
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            for row, offsets, data in row_chunks(texts) if net else ():
                symbols, rows, sizes = windows_of(offsets, data)
                odds = np.concatenate([net.probabilities(symbols[:, i : i + 128]) for i in range(0, len(rows), 128)])
                total = np.zeros((len(offsets) - 1, len(net.languages)))
                np.add.at(total, rows, odds * sizes[:, None])
                mean = total / np.maximum(1, np.diff(offsets))[:, None]
                here = letters[row : row + len(mean)]
                names[row : row + len(mean)][here] = np.array(net.languages, object)[mean.argmax(axis=1)][here]
                scores[row : row + len(mean)][here] = np.minimum(1, mean.max(axis=1))[here]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], names=[*batch.schema.names, lang_as, score_as])

    return docs.mapInArrow(predict, docs.withColumns({lang_as: F.lit(""), score_as: F.lit(0.0)}).schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a quarter of the documents, by checksum of the id, is held out from training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = learn_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")
