"""Remove byte strings that occur more than once, by merging Burrows-Wheeler transforms.

The strings of a bucket are cut into shards. Each shard's suffixes are sorted on
their own, which gives its Burrows-Wheeler transform: for every suffix, in sorted
order, the symbol before it. The transforms are then merged without comparing
suffixes of different shards. One pass deals all places out by the symbol before
them, which turns an order by the first h symbols into one by the first h + 1.
Neighbours that agree in h symbols form an interval. An interval of one place stays
alone in every later pass and is left out, so passes soon look at repeated text only.

To need fewer passes, a symbol is a group of ``step`` bytes. A string then holds
``step`` interleaved chains, one for each offset, and every byte starts a suffix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.llm.repeats import Unit, covered_ranges, cut_out, stretches_of
from fitloom.llm.texts import row_bytes, spread

SHARD_BYTES = 1 << 18


def chains(data: np.ndarray, offsets: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all suffixes, and the suffix that follows each.

    Bytes are numbered as in ``data``. Each string of n bytes has n + 1 suffixes: its
    last ``step`` numbers, one of them beyond its bytes, are the chains' empty ends.
    Ends have symbol 0 and follow themselves. Strings have at least ``step`` bytes.
    """
    strings = len(offsets) - 1
    lengths = np.diff(offsets) + 1
    begin = offsets[:-1] + np.arange(strings)
    padded = np.zeros(lengths.sum() + step, np.uint8)
    padded[spread(begin, begin + lengths - 1)] = data
    group = np.zeros(lengths.sum(), np.uint64)
    for i in range(step):
        group = (group << np.uint64(8)) | padded[i:i + len(group)]
    symbol = np.unique(group, return_inverse=True)[1] + 1
    following = np.arange(len(symbol)) + step
    ends = (begin + lengths)[:, None] - np.arange(1, step + 1)
    symbol[ends] = 0
    following[ends] = ends
    return symbol, following


def sort_suffixes(symbol: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Suffixes of one shard in order, by doubling the sorted length. Ends come first, by number."""
    ends = np.flatnonzero(symbol == 0)
    rank = symbol + len(ends) - 1
    rank[ends] = np.arange(len(ends))
    while True:
        key = rank.astype(np.uint64) * np.uint64(rank.max() + 1) + rank[following].astype(np.uint64)
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(new) - 1:
            return order
        following = following[following]


def merge_transforms(before: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge shards by their first ``depth`` symbols, and find the intervals that agree in all of them.

    ``before`` holds each shard's transform: the symbol before every suffix, 0 at the
    start of a chain. Places are numbered shard after shard. Returns the places in
    intervals of two and more, in merged order, and the number of each one's interval.
    """
    symbols = np.concatenate(before)
    first = np.cumsum([0, *map(len, before)])
    step = np.empty(len(symbols), np.int64)  # the place of the suffix that is longer by the symbol before
    for low, high in zip(first[:-1], first[1:], strict=True):
        step[low + _by_symbol(symbols[low:high])] = np.arange(low, high)
    place, interval = np.arange(len(symbols)), np.zeros(len(symbols), np.int64)
    for _ in range(depth):
        symbol = symbols[place]
        inner = np.flatnonzero(symbol)
        order = inner[_by_symbol(symbol[inner])]
        symbol, interval, place = symbol[order], interval[order], step[place[order]]
        apart = np.ones(len(order) + 1, dtype=bool)
        apart[1:-1] = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        shared = ~(apart[:-1] & apart[1:])
        place, interval = place[shared], np.cumsum(apart[:-1])[shared]
    return place, interval


def _by_symbol(symbols: np.ndarray) -> np.ndarray:
    """Order by symbol (below 2 ** 32), equal ones as they stand: two passes over 16 bits each."""
    order = np.argsort((symbols & 0xFFFF).astype(np.uint16), kind="stable")
    return order[np.argsort((symbols >> 16).astype(np.uint16)[order], kind="stable")]


def repeated_suffixes(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Mark each byte at which a string of ``width`` bytes starts that also starts at another byte."""
    step = next(s for s in (7, 6, 5, 4, 3, 2, 1) if width % s == 0) if width % 8 else 8
    symbol, following = chains(data, offsets, step)
    preceding = np.zeros(len(symbol), np.int64)
    inner = following != np.arange(len(symbol))
    preceding[following[inner]] = symbol[inner]
    begin = np.append(offsets[:-1] + np.arange(len(offsets) - 1), len(symbol))
    cuts = np.unique(np.searchsorted(begin, np.arange(0, len(symbol), SHARD_BYTES)))
    edges = np.append(begin[cuts], len(symbol))
    edges[0] = 0
    edges = np.unique(edges)
    sorted_shards = [low + sort_suffixes(symbol[low:high].copy(), following[low:high] - low)
                     for low, high in zip(edges[:-1], edges[1:], strict=True)]
    place, _ = merge_transforms([preceding[s] for s in sorted_shards], width // step)
    repeated = np.zeros(len(symbol), dtype=bool)
    repeated[np.concatenate(sorted_shards)[place]] = True
    return repeated[spread(begin[:-1], begin[1:] - 1)]


def _repeated_bytes(width: int):
    """Windows of the packed runs that occur again, in any run."""

    def compare(table: pa.Table) -> tuple[np.ndarray, ...]:
        data, offsets = row_bytes(table.column("packed").combine_chunks())
        windows, copies = table.column("windows").to_numpy(), table.column("copies").to_numpy()
        repeated = repeated_suffixes(data, offsets, width)[spread(offsets[:-1], offsets[:-1] + windows)]
        rows = np.concatenate([[0], np.cumsum(windows)])
        row, first, end = stretches_of(repeated | np.repeat(copies > 1, windows), rows)
        return row, first - rows[row], end - rows[row], np.zeros(len(row), np.int64)

    return compare


def remove_repeated_strings(documents: DataFrame, width: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that also starts anywhere else.

    Texts are taken as UTF-8. All occurrences go, the first one too, also within one
    document, and overlapping ones. Matches never cross documents, and are judged on
    the given texts. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept``, the bytes that are left; they may begin or end within a character.

    Null texts count as empty. Documents need distinct ids; rows without an id are left out.
    """
    unit = Unit(words=False, width=width, gram=max(1, width // 4))
    given = documents.where("doc_id is not null").select("doc_id", "text")
    ranges = covered_ranges(given, unit, _repeated_bytes(width), lower_only=False)
    return cut_out(given, ranges, unit, []).withColumnRenamed("n_symbols", "n_bytes")
