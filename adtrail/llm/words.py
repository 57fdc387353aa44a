"""Words of whole texts as 64-bit hashes, for a batch of documents at a time.

An Arrow string column keeps all its texts in one byte buffer, so the words of
thousands of documents are found and hashed with a few numpy operations. A
word's hash is a polynomial over random values of its bytes, taken from prefix
sums modulo 2**64; capital A-Z count as small letters unless asked otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# White space: blank and the control characters from tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
SPACES = ~_SPACE
# Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_first : _last + 1] = True


class Words(NamedTuple):
    """Words of consecutive rows: row ``i`` has ``hashes[first[i]:first[i + 1]]``.

    ``data`` holds the bytes of all the rows, divided at ``offsets``; a word's are from ``starts`` to ``ends``.
    """

    start_row: int
    first: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def row_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about ``chunk_bytes``: first row, row offsets and bytes. A longer text comes alone and whole."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield row, offsets[row : last + 1] - offsets[row], data[offsets[row] : offsets[last]]
        row = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to ``ends``."""
    size = max(CHUNK_BYTES * 2, 1 << (len(data) + 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[data] * _powers(_BASE, size)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])


def hashed_words(texts: pa.Array, word_bytes: np.ndarray = SPACES, fold_case: bool = True) -> Iterator[Words]:
    """The words of every text: the longest runs of ``word_bytes``. Null counts as empty."""
    for row, offsets, data in row_chunks(texts):
        inside = word_bytes[data]
        before = np.empty(len(data), bool)
        before[:1] = False
        before[1:] = inside[:-1]
        edges = offsets[:-1][np.diff(offsets) > 0]
        before[edges] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after[edges[1:] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        hashes = span_hashes(data, starts, ends, fold_case)
        yield Words(row, np.searchsorted(starts, offsets), hashes, data, starts, ends, offsets)


def run_hashes(words: Words, at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``length`` words that begin with the words ``at``."""
    n = len(words.hashes)
    size = max(CHUNK_BYTES * 2, 1 << (n + 1).bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * _powers(_BASE, size)[:n], out=sums[1:])
    return mix((sums[at + length] - sums[at]) * _powers(_INVERSE, size)[at] + length.astype(np.uint64))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the row of each; a shorter row is one run of all its words."""
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(runs) - runs, runs) + words.first[:-1][rows]
    return run_hashes(words, at, np.minimum(size, counts)[rows]), rows
