"""Which documents are mostly content, judged line by line.

A linear-chain conditional random field marks each line as content or boilerplate
from counts of its words and characters, and from the label of the line before. It is trained
on documents labelled as a whole; Viterbi decoding finds the best labels of a whole
text, and the share of its characters in content lines decides whether it is kept.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.words import Words, hashed_words, mix, run_hashes, span_hashes

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class LineModel(NamedTuple):
    """Weights of a line's features for content, and of content or boilerplate (0) after either."""

    weights: np.ndarray
    steps: np.ndarray


class Lines(NamedTuple):
    """The lines with a word of consecutive rows: their row, features and number of characters in words."""

    row: np.ndarray
    features: np.ndarray
    chars: np.ndarray


def _total(flags: np.ndarray) -> np.ndarray:
    """Sums of the flags before each place, so that two of them give the count between."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(flags, dtype=np.int64)])


def _bytes_in(data: np.ndarray, chosen: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chosen)] = True
    return table[data]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, 0 if it occurs once, 1 at the first of several places and 2 at the later ones."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), np.int8)
    found[order[:-1]] = same
    found[order[1:][same]] = 2
    return found


def described(words: Words) -> tuple[dict[str, np.ndarray], Lines]:
    """The counts of every row, and its lines."""
    data, starts, ends = words.data, words.starts, words.ends
    rows, row = np.diff(words.first), words.row_of_word()
    row_key = mix(np.arange(1, len(rows) + 1))

    windows = np.flatnonzero(np.arange(len(starts)) + 2 < words.first[row + 1])
    twice = _repeated(run_hashes(words, windows, np.full(len(windows), 3)) ^ row_key[row[windows]]) > 0
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, windows[twice], 1)
    np.add.at(covered, windows[twice] + 3, -1)
    repeats = np.cumsum(covered)[:-1] > 0

    breaks = np.flatnonzero(data == 0x0A)
    after = np.searchsorted(breaks, starts)
    first = np.flatnonzero(np.diff(after + row, prepend=-1))
    last = np.append(first[1:], len(starts))[: len(first)]
    line_row = row[first]
    bounds = np.concatenate([[-1], breaks, [len(data)]])
    begin = np.maximum(words.offsets[line_row], bounds[after[first]] + 1)
    end = np.minimum(words.offsets[line_row + 1], bounds[after[first] + 1])
    copies = _repeated(span_hashes(data, begin, end, fold_case=False) ^ row_key[line_row]) == 2

    # A character counts at its first byte; white space lies outside words.
    chars = _total(((data & 0xC0) != 0x80) & ~_bytes_in(data, b" \t\n\x0b\x0c\r"))
    symbols = _total(_bytes_in(data, SYMBOLS))
    capital, small = _total((data >= 0x41) & (data <= 0x5A)), _total((data >= 0x61) & (data <= 0x7A))
    loud, digits = _total(data == 0x21), _total((data >= 0x30) & (data <= 0x39))
    stutter = np.zeros(len(starts), bool)
    stutter[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    stutters, repeated = _total(stutter), _total(repeats)

    n = last - first
    line_chars = chars[end] - chars[begin]
    capitals = capital[end] - capital[begin]
    features = np.stack([
        np.ones(len(n)), np.minimum(1, (symbols[end] - symbols[begin]) / np.maximum(1, n)), np.minimum(1, (loud[end] - loud[begin]) / np.maximum(1, n)),
        capitals / np.maximum(1, capitals + small[end] - small[begin]), (digits[end] - digits[begin]) / np.maximum(1, line_chars),
        (stutters[last] - stutters[first]) / np.maximum(1, n), (repeated[last] - repeated[first]) / np.maximum(1, n),
        _bytes_in(data[ends[last - 1] - 1], SENTENCE_ENDS), n <= 3, copies, np.log1p(n) / 5,
    ], axis=1).astype(float)
    edges = words.offsets
    counts = {
        "n_words": rows, "word_chars": np.diff(chars[edges]), "n_symbols": np.diff(symbols[edges]),
        "n_dup_lines": np.bincount(line_row[copies], minlength=len(rows)), "n_repeat_words": np.diff(repeated[words.first]),
    }
    return counts, Lines(line_row, features, line_chars)


def _places(row: np.ndarray) -> list[np.ndarray]:
    """The first lines of all texts, the second ones, and so on. Every line follows the one before it in its text."""
    first = np.flatnonzero(np.diff(row, prepend=-1))
    place = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
    order = np.argsort(place, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(place[order])) + 1)


def content_lines(model: LineModel, lines: Lines) -> np.ndarray:
    """Whether each line is content in the most likely labelling of its text. Equal labellings count as content."""
    best = np.stack([np.zeros(len(lines.row)), lines.features @ model.weights], axis=1)
    before, places = np.zeros(best.shape, np.int8), _places(lines.row)
    for here in places[1:]:
        options = best[here - 1][:, :, None] + model.steps
        before[here] = options[:, 1] >= options[:, 0]
        best[here] += options.max(axis=1)
    label = (best[:, 1] >= best[:, 0]).astype(np.int8)
    for here in places[:0:-1]:
        label[here - 1] = before[here, label[here]]
    return label.astype(bool)


def train(lines: Lines, content: np.ndarray, rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Fit to lines of which ``content`` tells the label, by the likelihood of whole labellings. Both labels count alike."""
    places, target = _places(lines.row), np.stack([~content, content], axis=1).astype(float)
    balance = (0.5 / np.maximum(1, target.sum(axis=0)))[content.astype(int)]
    follows = np.concatenate(places[1:]) if len(places) > 1 else np.zeros(0, int)
    seen_steps = np.einsum("n,ni,nj->ij", balance[follows], target[follows - 1], target[follows])
    size = lines.features.shape[1]
    values, speed, spread = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for n in range(1, rounds + 1):
        weights, steps = values[:size], values[size:].reshape(2, 2)
        score = np.stack([np.zeros(len(content)), lines.features @ weights], axis=1)
        front, back = score.copy(), np.zeros_like(score)
        for here in places[1:]:
            front[here] += np.logaddexp.reduce(front[here - 1][:, :, None] + steps, axis=1)
        for here in places[:0:-1]:
            back[here - 1] = np.logaddexp.reduce(steps + (score[here] + back[here])[:, None, :], axis=2)
        total = np.logaddexp.reduce(front + back, axis=1)
        likely = np.exp(front + back - total[:, None])
        pairs = np.exp(front[follows - 1][:, :, None] + steps + (score[follows] + back[follows] - total[follows, None])[:, None, :])
        slope = np.concatenate([lines.features.T @ (balance * (likely[:, 1] - target[:, 1])), (np.einsum("n,nij->ij", balance[follows], pairs) - seen_steps).ravel()]) + decay * values
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values - rate * (speed / (1 - 0.9**n)) / (np.sqrt(spread / (1 - 0.99**n)) + 1e-9)
    return LineModel(values[:size], values[size:].reshape(2, 2))


def learn_line_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", texts_per_label: int = 1000, text_chars: int = 10_000) -> LineModel | None:
    """Train on the beginnings of at most ``texts_per_label`` texts that are good (1) and as many that are not (0).

    All lines of a text count as labelled like the text. Copies of a text count once. Unless there are texts of both
    kinds, there is no model.
    """
    ids = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("order"), F.left(F.col(text_col), F.lit(text_chars)).alias("text"))
    known = texts.select("id", "order").join(ids, "id").select("label", "order").distinct()
    good, bad = (known.where(F.col("label") == label).orderBy("order").limit(texts_per_label) for label in (1, 0))
    rows = texts.join(F.broadcast(good.unionByName(bad)), "order").groupBy("label", "order").agg(F.first("text").alias("text")).orderBy("order", "label").toArrow()
    good = rows["label"].to_numpy() == 1
    if good.all() or not good.any():
        return None
    parts = [(words.start_row, described(words)[1]) for words in hashed_words(rows["text"], fold_case=False)]
    lines = Lines(*(np.concatenate(part) for part in zip(*((found.row + start, found.features, found.chars) for start, found in parts), strict=True)))
    return train(lines, good[lines.row])


def judge_quality(docs: DataFrame, model: LineModel | None, text_col: str = "text", min_words: int = 50, max_repeat_percent: int = 50, min_content: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs`` with counts of the whole text and whether it is kept.

    A word is a run without white space. Added are ``n_words``; ``word_chars``; ``n_symbols`` (of ``#*$%&|<>``);
    ``n_dup_lines`` (lines with a word that equal an earlier one); ``n_repeat_words`` (words within runs of three that
    the text has more than once); ``base_failed`` (fewer than ``min_words`` words, or over ``max_repeat_percent`` of them
    repeated); ``content_share``, the part of the characters in content lines; and ``kept``, if it is at least
    ``min_content`` and the text has not failed. Null counts as an empty text, which fails. Without a model all lines are
    content. Existing columns of these names are replaced.
    """
    added = {**dict.fromkeys(COUNTS, F.lit(0).cast("long")), "content_share": F.lit(0.0), "base_failed": F.lit(True), "kept": F.lit(True)}
    docs, names = docs.drop(*added), list(added)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        for batch in batches:
            found = {name: np.zeros(batch.num_rows, np.int64) for name in COUNTS}
            share = np.zeros(batch.num_rows)
            for words in hashed_words(batch[text_col], fold_case=False):
                counts, lines = described(words)
                n = len(counts["n_words"])
                here = slice(words.start_row, words.start_row + n)
                for name, values in counts.items():
                    found[name][here] = values
                content = content_lines(shared.value, lines) if shared.value else np.ones(len(lines.row), bool)
                share[here] = np.bincount(lines.row, lines.chars * content, n) / np.maximum(1, counts["word_chars"])
            failed = (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > max_repeat_percent * found["n_words"])
            columns = [*found.values(), share, failed, ~failed & (share >= min_content)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], names=[*batch.schema.names, *names])

    return docs.mapInArrow(judge, docs.withColumns(added).schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document, after training on the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = learn_line_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return judge_quality(docs.select("doc_id", "text"), model).drop("text")
