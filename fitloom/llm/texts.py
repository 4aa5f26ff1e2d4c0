"""Numpy views of Arrow text columns: bytes, words and hashes of any stretch.

Python tasks receive texts as Arrow batches. These helpers look at all texts of
a slice at once, so that no work is done per word in Python. A word is a run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
SLICE_BYTES = 1 << 20

_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``size`` bytes of text, or one row."""
    offsets = row_bytes(batch.column(text))[1]
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def row_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column, and where each row begins (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Stretches:
    """Hashes of any stretch of a sequence of numbers, each in constant time.

    The hash of values v[a:b] is the sum of v[i] * base ** (i - a) modulo 2 ** 64,
    taken from prefix sums, and then mixed.
    """

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(_powers.get("up", ())) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
                steps[0] = 1
                _powers[name] = np.cumprod(steps)
        self._prefix = np.zeros(n, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers["up"][:n - 1], out=self._prefix[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._prefix[end] - self._prefix[start]) * _powers["down"][start])


@dataclass
class Words:
    """Words of many rows: byte range and hash of each, and where each row begins."""

    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of every row; a word never crosses from one row to the next."""
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~_IS_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(word[1:-1] & (edge[:-1] | ~word[:-2]))
    end = np.flatnonzero(word[1:-1] & (edge[1:] | ~word[2:])) + 1
    return Words(start, end, np.searchsorted(start, offsets), Stretches(data)(start, end))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each row's begin.

    A row of fewer words has one shingle, of all its words; a row without words has none.
    """
    counts = np.diff(words.rows)
    taken = np.where(counts, np.maximum(counts - size + 1, 1), 0)
    rows = np.concatenate([[0], np.cumsum(taken)])
    start = np.arange(rows[-1]) + np.repeat(words.rows[:-1] - rows[:-1], taken)
    end = np.minimum(start + size, np.repeat(words.rows[1:], taken))
    return Stretches(words.hashes)(start, end), rows


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over bytes that lie one after another."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)), pa.py_buffer(np.ascontiguousarray(data, np.uint8))])


def spread(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The positions of many ranges, one range after another."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)
