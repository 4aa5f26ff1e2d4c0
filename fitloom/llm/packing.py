"""Pack documents into sequences of fixed length, best fit first, without conflicts."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fitloom.llm.grouping import map_groups
from fitloom.llm.mixing import WORD
from fitloom.sources.storage import checkpointed

GROUP_PIECES = 2_000


def best_fit(sizes: Sequence[int], sources: Sequence[int], clusters: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Put pieces, in the given order, into the tightest bin that has no conflict with them.

    A bin takes one piece of a source and one of a cluster at most; a number below 0
    conflicts with nothing. Bins are kept in order of the room that is left. Each
    carries its sources and clusters as the bits of two numbers. The search starts at
    the tightest bin with room enough and goes on until one is free of conflicts; else
    a new bin is opened. Returns each piece's bin and its place in it.
    """
    order: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    bins, places = [], []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        source_bit, cluster_bit = (1 << source if source >= 0 else 0), (1 << cluster if cluster >= 0 else 0)
        for at in range(bisect_left(order, (size, -1)), len(order)):
            room, chosen = order[at]
            if not held_sources[chosen] & source_bit and not held_clusters[chosen] & cluster_bit:
                del order[at]
                break
        else:
            room, chosen = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[chosen] |= source_bit
        held_clusters[chosen] |= cluster_bit
        bins.append(chosen)
        places.append(capacity - room)
        insort(order, (room - size, chosen))
    return bins, places


def _numbers(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Small numbers for values that occur twice or more; -1 for others and where ``known`` is false."""
    _, number, counts = np.unique(values, return_inverse=True, return_counts=True)
    repeated = np.cumsum(counts > 1) - 1
    return np.where(known & (counts[number] > 1), repeated[number], -1)


def pack_documents(documents: DataFrame, capacity: int = 2_048) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` words.

    A longer document is cut into pieces of ``capacity`` words and a rest. No sequence
    holds two pieces of one source, nor two copies of one text. Documents are dealt
    by hash over groups of about 2,000 pieces, which are packed independently, longest
    piece first; so sources and copies spread evenly, and no task packs them all.

    Returns a row for each piece: ``doc_id``, ``source``, ``piece`` (from 0), ``start``
    and ``length`` (its words in the document), ``sequence``, and ``place``, the words
    before it in the sequence. Null and empty texts are pieces of length 0. A null
    source conflicts with nothing. Rows that repeat an id are packed like others.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    last = F.greatest(F.ceil(F.col("size") / capacity) - 1, F.lit(0)).cast("int")
    pieces = checkpointed(
        documents.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("cluster"), F.col("text").isNotNull().alias("known"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("start", F.col("piece") * F.lit(capacity))
        .withColumn("length", F.least(F.lit(capacity), F.col("size") - F.col("start"))).drop("size"))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            part = table.slice(low, high - low).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
            source = part.column("source").combine_chunks()
            sources = _numbers(source.dictionary_encode().indices.fill_null(-1).to_numpy(), source.is_valid().to_numpy(zero_copy_only=False))
            clusters = _numbers(part.column("cluster").to_numpy(), part.column("known").to_numpy())
            bins, places = best_fit(part.column("length").to_pylist(), sources.tolist(), clusters.tolist(), capacity)
            sequence = part.column("group").to_numpy() * (1 << 32) + np.array(bins)
            out = part.select(["doc_id", "source", "piece", "start", "length"])
            yield from out.append_column("sequence", pa.array(sequence)).append_column("place", pa.array(places, pa.int32())).to_batches()

    return map_groups(pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))), ["group"], pack,
                      "doc_id long, source string, piece int, start int, length int, sequence long, place int", rows=GROUP_PIECES)
