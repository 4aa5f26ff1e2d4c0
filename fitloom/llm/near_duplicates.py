"""Near-duplicate texts by Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; texts that agree on a whole band meet. The
signatures tell which of them may be alike, and exact n-gram sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fitloom.llm.grouping import components, in_blocks, lowest_linked, map_groups, written
from fitloom.llm.texts import binary_column, find_words, mixed, row_bytes, shingles, slices

BLOCK = 1_000


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` hashes needed so that two texts of this similarity meet with the given chance."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))


def signatures(documents: DataFrame, ngram: int, bands: int, rows: int, seed: int) -> DataFrame:
    """MinHash of every text that has words: doc_id, digest, one key for each band, and a sketch.

    The sketch keeps one byte of each minimum; the share of equal bytes estimates the similarity.
    """
    factors = np.random.default_rng(seed).integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            hashes, starts = shingles(find_words(*row_bytes(part.column("text"))), ngram)
            full = np.flatnonzero(np.diff(starts))
            if not len(full):
                continue
            least = np.stack([np.minimum.reduceat(hashes * f, starts[full]) for f in factors], axis=1)
            keys = mixed((mixed(least) * factors).reshape(-1, bands, rows).sum(axis=2) + np.arange(bands, dtype=np.uint64))
            sketch = (least >> np.uint64(20)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(full)), part.column("digest").take(pa.array(full)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * bands), pa.array(keys.ravel().view(np.int64))),
                binary_column(sketch.ravel(), np.arange(len(full) + 1) * sketch.shape[1]),
            ], ["doc_id", "digest", "keys", "sketch"])

    return (documents.where("doc_id is not null").select("doc_id", "text", F.md5("text").alias("digest"))
            .mapInArrow(run, "doc_id long, digest string, keys array<long>, sketch binary"))


def _alike(least: float):
    """Links between members of a band's group whose sketches agree in a share of ``least`` or more."""

    def run(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = table.column("doc_id").to_numpy()
        data, offsets = row_bytes(table.column("sketch").combine_chunks())
        sketch = data.reshape(len(ids), -1)
        sizes = np.diff(cuts)
        pairs = cuts[:-1][sizes == 2]
        pairs = pairs[(sketch[pairs] == sketch[pairs + 1]).mean(axis=1) >= least]
        a, b = [ids[pairs]], [ids[pairs + 1]]
        for low, high in zip(cuts[:-1][sizes > 2], cuts[1:][sizes > 2], strict=True):
            own, order = sketch[low:high], np.argsort(ids[low:high])
            own = own[order]
            linked = np.concatenate([(own[i:i + 64, None] == own).mean(axis=2) >= least for i in range(0, len(own), 64)])
            root = lowest_linked(linked)
            a.append(ids[low:high][order])
            b.append(ids[low:high][order][root])
        a, b = np.concatenate(a), np.concatenate(b)
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return run


def _ngram_sets(ngram: int):
    """Replace each text by its sorted set of n-gram hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            hashes, starts = shingles(find_words(*row_bytes(part.column("text"))), ngram)
            sets = [np.unique(hashes[i:j]) for i, j in zip(starts[:-1], starts[1:], strict=True)]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]) * 8
            at = part.schema.get_field_index("text")
            yield part.set_column(at, "ngrams", binary_column(np.concatenate(sets).view(np.uint8), ends))

    return run


def _compare(least: float):
    """Exact similarity of all pairs of a block: links of each text, and the smallest text it hangs on."""

    def run(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, copies, block = (table.column(c).to_numpy() for c in ("doc_id", "copies", "block"))
        apart = table.column("low").to_numpy() != table.column("high").to_numpy()
        data, offsets = row_bytes(table.column("ngrams").combine_chunks())
        values, offsets = data.view(np.uint64) if len(data) else np.zeros(0, np.uint64), offsets // 8
        links, root, kept = np.zeros(len(ids), np.int64), ids.copy(), np.ones(len(ids), dtype=bool)
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            order = np.argsort(ids[low:high], kind="stable")
            again = np.zeros(high - low, dtype=bool)  # copies of a whole row meet here; one of them counts
            again[order[1:]] = ids[low:high][order[1:]] == ids[low:high][order[:-1]]
            kept[low:high] = ~again
            shared = _overlaps(values[offsets[low]:offsets[high]], np.diff(offsets[low:high + 1]))
            sizes = np.diff(offsets[low:high + 1])
            linked = shared >= least * (sizes[:, None] + sizes - shared) - 1e-9
            np.fill_diagonal(linked, False)
            linked[again], linked[:, again] = False, False
            if apart[low]:
                linked &= block[low:high, None] != block[low:high]
            links[low:high] = linked @ copies[low:high]
            root[low:high][order] = ids[low:high][order][lowest_linked(linked[np.ix_(order, order)])]
        yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (ids, root, links)], ["doc_id", "root", "links"])

    return run


def _overlaps(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number of values that each two sets have in common; the sets lie one after another."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    distinct, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    common = counts > 1
    number = np.cumsum(common) - 1
    kept = common[column]
    owner, column = owner[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), np.float32)
    for first in range(0, int(common.sum()), 2048):
        i, j = np.searchsorted(column, [first, first + 2048])
        held = np.zeros((n, 2048), np.float32)
        held[owner[i:j], column[i:j] - first] = 1
        shared += held @ held.T
    return shared.astype(np.int64)


def near_duplicates(documents: DataFrame, similarity: float = 0.8, ngram: int = 5, recall: float = 0.9995,
                    rows: int = 5, seed: int = 11) -> DataFrame:
    """Group texts whose sets of ``ngram`` consecutive words have a Jaccard similarity of at least ``similarity``.

    Returns a row for each document: ``doc_id``; ``class_id``, the smallest doc_id
    that it is linked to, directly or over others; ``text_id``, the smallest doc_id
    with exactly its text; and ``n_links``, the number of other documents that are
    at least this similar, copies included.

    Exact copies are one text from the first step on. Texts meet where a whole band
    of their signatures agrees; ``recall`` is the chance that two texts just at the
    threshold meet. Large groups are compared block by block, in different tasks,
    so every link counts, and what is written grows with documents, not with links.
    Each component of candidates is then compared on full n-gram sets.

    A text of fewer than ``ngram`` words has one n-gram, of all its words. Texts that
    are null or without words are linked to nothing. Copies of a whole row count as one
    document; rows without an id are left out.
    """
    bands = bands_for(similarity, recall, rows)
    signed = written(signatures(documents, ngram, bands, rows, seed))
    each = signed.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    texts = each.groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"))
    first = written(texts.join(signed.select(F.col("doc_id").alias("text_id"), "keys", "sketch"), "text_id"))
    keys = first.select(F.col("text_id").alias("doc_id"), F.explode("keys").alias("key"))
    meeting = written(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"))
    met = (keys.join(meeting, "key").join(first.select(F.col("text_id").alias("doc_id"), "sketch"), "doc_id"))
    candidates = components(map_groups(in_blocks(met, F.col("members"), "doc_id", BLOCK), ["key", "low", "high"],
                                       _alike(similarity - 0.15), "a long, b long"))
    sizes = written(candidates.groupBy("root").agg(F.count("*").alias("members")))
    members = (candidates.join(sizes, "root").join(first.select(F.col("text_id").alias("node"), "copies"), "node")
               .select(F.col("node").alias("doc_id"), F.col("root").alias("part"), "members", "copies"))
    sets = (documents.select("doc_id", "text").join(members, "doc_id")
            .mapInArrow(_ngram_sets(ngram), "doc_id long, ngrams binary, part long, members long, copies long"))
    compared = written(map_groups(in_blocks(sets, F.col("members"), "doc_id", BLOCK), ["part", "low", "high"],
                                  _compare(similarity), "doc_id long, root long, links long", rows=2_000))
    classes = components(compared.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy(F.col("doc_id").alias("text_id")).agg(F.sum("links").alias("links"))
    texts = (texts.join(links, "text_id", "left").join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
             .select("digest", "text_id", F.coalesce("root", "text_id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = each.join(texts, "digest").drop("digest")
    return (documents.where("doc_id is not null").select("doc_id").distinct().join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("text_id", "doc_id").alias("text_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
