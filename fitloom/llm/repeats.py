"""Find stretches of fixed length that occur more than once in a corpus.

A window is a stretch of ``width`` symbols (words or bytes) of one text. Windows are
brought together by an anchor: the gram of ``gram`` symbols with the smallest hash
in the window. Equal windows have equal anchors, and consecutive windows mostly
share one, so a whole run of windows travels as one packed string.

Only runs whose anchor occurs again are looked at. If all runs with an anchor are
equal, their windows are repeated as they stand. Otherwise one of each distinct run
is sent to its anchor's bucket, where its windows are compared with the others'.
The most common anchors are known to every task, so that a passage which many texts
share is settled in one piece where it is found and its runs are not shuffled.
Where very many runs share an anchor, as around a line that half of the corpus has,
no bucket could hold them; their windows go separate ways, each by its own digest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fitloom.llm.grouping import map_groups, written
from fitloom.llm.texts import Stretches, binary_column, find_words, row_bytes, slices, spread


CROWD = 10_000
COMMON = 2_000


@dataclass(frozen=True)
class Unit:
    """What a text is made of: words or bytes."""

    words: bool
    width: int
    gram: int

    def symbols(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all rows, where each row begins, the bytes, and each symbol's byte range."""
        data, offsets = row_bytes(column)
        if self.words:
            words = find_words(data, offsets)
            return words.hashes, words.rows, data, words.start, words.end
        at = np.arange(len(data) + 1)
        return data, offsets, data, at[:-1], at[1:]


def find_runs(symbols: np.ndarray, rows: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: row, start, number of windows, anchor and digest.

    The anchor is the leftmost gram of smallest hash, which depends on a window's content alone.
    """
    if len(symbols) < width:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    stretch = Stretches(symbols)
    at = np.arange(len(symbols) - gram + 1)
    grams = stretch(at, at + gram)
    least = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    reach, span = width - gram + 1, 1
    while span * 2 <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < reach:
        least = np.minimum(least[:span - reach], least[reach - span:])
    start = spread(rows[:-1], np.maximum(rows[:-1], rows[1:] - width + 1))
    least = least[start]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(start)))
    start = start[first]
    row = np.searchsorted(rows, start, "right") - 1
    anchor = grams[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return row, start - rows[row], windows, anchor.view(np.int64), stretch(start, start + windows + width - 1).view(np.int64)


def _runs_of(unit: Unit):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            symbols, rows, *_ = unit.symbols(part.column("text"))
            row, start, windows, anchor, digest = find_runs(symbols, rows, unit.width, unit.gram)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(start, pa.int32()), pa.array(windows, pa.int32()),
                 pa.array(anchor), pa.array(digest)], ["doc_id", "start", "windows", "anchor", "digest"])

    return run


def _packed(unit: Unit):
    """Cut the wanted runs out of their texts, one packed string for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            _, rows, data, begin, end = unit.symbols(part.column("text"))
            wanted = part.column("runs")
            each = wanted.flatten()
            start = each.field("start").to_numpy() + np.repeat(rows[:-1], np.diff(wanted.offsets.to_numpy()))
            low, high = begin[start], end[start + each.field("windows").to_numpy() + unit.width - 2]
            yield pa.RecordBatch.from_arrays(
                [*(each.field(c) for c in ("anchor", "digest", "windows", "copies", "lowest")),
                 binary_column(data[spread(low, high)], np.concatenate([[0], np.cumsum(high - low)]))],
                ["anchor", "digest", "windows", "copies", "lowest", "packed"])

    return run


def _windows_of(unit: Unit):
    """Every window of the wanted runs on its own, by digest."""
    pack = _packed(unit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in pack(batches) for p in slices(b, "packed")):
            symbols, rows, *_ = unit.symbols(part.column("packed"))
            windows = part.column("windows").to_numpy()
            start = spread(rows[:-1], rows[:-1] + windows)
            row = np.repeat(np.arange(len(part)), windows)
            digest = Stretches(symbols)(start, start + unit.width).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(pa.array(row)) for c in ("anchor", "digest", "windows", "copies", "lowest")),
                 pa.array(start - rows[row], pa.int32()), pa.array(digest)],
                ["anchor", "digest", "windows", "copies", "lowest", "from", "window"])

    return run


def _settled(common: pa.Table, any_text: bool):
    """Join successive runs that equal the first run of a common anchor to one; other runs stay as they are.

    Unless ``any_text``, a run of the first text itself is left as it is.
    """
    common = common.sort_by("anchor")
    known, lowest, first = (common.column(c).to_numpy() for c in ("anchor", "lowest", "first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, start, windows, anchor, digest = (batch.column(c).to_numpy() for c in ("doc_id", "start", "windows", "anchor", "digest"))
            at = np.minimum(np.searchsorted(known, anchor), len(known) - 1)
            settled = (known[at] == anchor) & (first[at] == digest) & (any_text | (doc > lowest[at]))
            goes_on = np.zeros(len(batch), dtype=bool)
            goes_on[1:] = settled[1:] & settled[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + windows[:-1])
            begin = np.flatnonzero(~goes_on)
            if len(begin):
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c[begin]) for c in (doc, start)), pa.array(np.add.reduceat(windows, begin), pa.int32()),
                     *(pa.array(c[begin]) for c in (anchor, digest, settled))],
                    ["doc_id", "start", "windows", "anchor", "digest", "settled"])

    return run


def covered_ranges(documents: DataFrame, unit: Unit, compare: Callable[[pa.Table], tuple[np.ndarray, ...]],
                   lower_only: bool) -> DataFrame:
    """Symbols of each text that repeated windows cover: doc_id and an array of ranges ``spans``.

    With ``lower_only`` a window counts as repeated only if a text with a smaller
    doc_id has it too; a run that equals that of the first text with its anchor is then
    repeated as it stands. ``compare`` gets packed runs of whole buckets and returns, for
    stretches of their windows that are repeated, the run's row, the first window, the
    end, and the smallest doc_id with such a window.
    """
    runs = written(documents.select("doc_id", "text").mapInArrow(
        _runs_of(unit), "doc_id long, start int, windows int, anchor long, digest long"))
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("found"), F.min("doc_id").alias("lowest"), F.max("doc_id").alias("_highest"),
        (F.min("digest") == F.max("digest")).alias("alike"), F.min_by("digest", "doc_id").alias("first"))
    anchors = written(anchors.where("lowest < _highest" if lower_only else "found > 1").drop("_highest"))
    # An anchor with a share of all runs is one of COMMON at most, so these fit into every task.
    common = anchors.where(F.col("found") * COMMON > runs.count())
    common = (common if lower_only else common.where("alike")).select("anchor", "lowest", "first").toArrow()
    schema = "doc_id long, start int, windows int, anchor long, digest long, settled boolean"
    runs = runs.mapInArrow(_settled(common, not lower_only), schema) if len(common) else runs.withColumn("settled", F.lit(False))
    anchors = anchors.withColumn("crowded", F.col("found") > CROWD).drop("found")
    live = written(runs.where("not settled").join(anchors, "anchor"))  # both sides come from tables, so that Spark can split common anchors
    reach = F.lit(unit.width - 1)
    repeated = F.col("doc_id") > F.col("lowest") if lower_only else F.lit(True)
    settled = F.col("alike") | (F.col("digest") == F.col("first")) if lower_only else F.col("alike")
    plain = live.where(settled).where(repeated).select("doc_id", "start", "windows").union(runs.where("settled").select("doc_id", "start", "windows"))
    plain = plain.select("doc_id", F.array(F.struct("start", (F.col("start") + F.col("windows") + reach).alias("stop"))).alias("spans"))

    mixed = live.where("not alike").drop("lowest")
    open_runs = live.where(~settled).where(repeated).drop("lowest")

    def packed(runs: DataFrame, function: Callable, schema: str) -> DataFrame:
        distinct = runs.groupBy("anchor", "digest", "windows").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("home"))
        wanted = (distinct.select(F.col("home.doc_id").alias("doc_id"), F.struct(
            F.col("home.start").alias("start"), "windows", "anchor", "digest", "copies", F.col("home.doc_id").alias("lowest")).alias("run"))
            .groupBy("doc_id").agg(F.collect_list("run").alias("runs")))
        return documents.join(wanted, "doc_id").mapInArrow(
            function(unit), f"anchor long, digest long, windows int, copies long, lowest long, {schema}")

    def bucket(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        row, first, end, lowest = compare(table)
        begin = np.flatnonzero(np.diff(row, prepend=-1))
        stretches = pa.StructArray.from_arrays([pa.array(first, pa.int32()), pa.array(end, pa.int32()), pa.array(lowest, pa.int64())],
                                               ["from", "to", "lowest"])
        own = pa.array(row[begin])
        yield pa.RecordBatch.from_arrays(
            [*(table.column(c).combine_chunks().take(own) for c in ("anchor", "digest", "windows")),
             pa.ListArray.from_arrays(pa.array(np.append(begin, len(row)), pa.int32()), stretches)],
            ["anchor", "digest", "windows", "stretches"])

    found = map_groups(packed(mixed.where("not crowded"), _packed, "packed binary"), ["anchor"], bucket, "anchor long, digest long, windows int, "
                       "stretches array<struct<from:int,to:int,lowest:long>>", rows=4_000)
    if anchors.where("crowded and not alike").head(1):
        alone = packed(mixed.where("crowded"), _windows_of, "from int, window long")
        again = (alone.groupBy("anchor", "window").agg(F.sum("copies").alias("copies"), F.min("lowest").alias("lowest"))
                 .where("copies > 1").drop("copies"))
        found = found.union(
            alone.drop("copies", "lowest").join(again, ["anchor", "window"]).groupBy("anchor", "digest", "windows")
            .agg(F.collect_list(F.struct("from", (F.col("from") + 1).alias("to"), "lowest")).alias("stretches")))
    own = F.filter("stretches", lambda s: (F.col("doc_id") > s.lowest) if lower_only else F.lit(True))
    compared = (open_runs.join(found, ["anchor", "digest", "windows"])
                .select("doc_id", F.transform(own, lambda s: F.struct(
                    (F.col("start") + s["from"]).alias("start"), (F.col("start") + s["to"] + reach).alias("stop"))).alias("spans"))
                .where(F.size("spans") > 0))
    return plain.union(compared).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def stretches_of(flags: np.ndarray, rows: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal stretches of set flags that cross no row and no change of the values: row, first and end."""
    edge = np.zeros(len(flags) + 1, dtype=bool)
    edge[rows] = True
    for v in values:
        edge[1:-1] |= v[1:] != v[:-1]
    padded = np.concatenate([[False], flags, [False]])
    first = np.flatnonzero(flags & (edge[:-1] | ~padded[:-2]))
    end = np.flatnonzero(flags & (edge[1:] | ~padded[2:])) + 1
    return np.searchsorted(rows, first, "right") - 1, first, end


def cut_out(documents: DataFrame, ranges: DataFrame, unit: Unit, carry: list[str]) -> DataFrame:
    """Remove ranges of symbols from every text, and carry other columns along.

    Returns doc_id, the number of symbols before (``n_symbols``), how many were removed
    (``n_removed``), in how many maximal stretches (``n_spans``), and ``kept``: the
    words that are left, joined by one space, or the bytes that are left.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            _, rows, data, begin, end = unit.symbols(part.column("text"))
            spans = part.column("spans")
            each = spans.flatten()
            base = np.repeat(rows[:-1], np.diff(spans.offsets.to_numpy()))
            depth = np.zeros(rows[-1] + 1, np.int64)
            np.add.at(depth, base + each.field("start").to_numpy(), 1)
            np.add.at(depth, base + each.field("stop").to_numpy(), -1)
            removed = np.cumsum(depth)[:-1] > 0
            row = stretches_of(removed, rows)[0]
            kept = np.flatnonzero(~removed)
            left = np.searchsorted(kept, rows)
            if unit.words:
                sizes = end[kept] - begin[kept] + 1
                sizes[left[1:][np.diff(left) > 0] - 1] -= 1  # no space after a row's last word
                out = np.full(sizes.sum(), 0x20, np.uint8)
                at = np.cumsum(sizes) - sizes
                out[spread(at, at + end[kept] - begin[kept])] = data[spread(begin[kept], end[kept])]
                ends = np.concatenate([[0], np.cumsum(sizes)])[left]
            else:
                out, ends = data[kept], left
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in fields), pa.array(np.diff(rows)), pa.array(np.diff(rows) - np.diff(left)),
                 pa.array(np.bincount(row, minlength=len(part))), binary_column(out, ends)],
                [*fields, "n_symbols", "n_removed", "n_spans", "kept"])

    fields = ["doc_id", *carry]
    empty = F.array().cast("array<struct<start:int,stop:int>>")
    schema = documents.select(fields).schema
    for name, kind in (("n_symbols", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        schema = schema.add(name, kind)
    return (documents.join(ranges, "doc_id", "left").withColumn("spans", F.coalesce("spans", empty))
            .mapInArrow(run, schema))
