"""Groups of rows for Arrow tasks, blocks of large groups, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fitloom.sources.storage import checkpointed, fresh_folder


def written(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back, so that it is computed once."""
    path = fresh_folder(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]],
               schema: str, rows: int = 20_000) -> DataFrame:
    """Apply a function to rows that are brought together by key.

    ``function`` gets a table of whole groups, in key order, and where each group
    begins. Small groups come many at a time, so that a task's memory depends on
    the largest group and on ``rows`` only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last, size = None, 0
        for batch in batches:
            if not len(batch):
                continue
            cuts = _cuts(batch, keys)
            first = tuple(batch.column(k)[0].as_py() for k in keys)
            if size >= rows:
                cut = 0 if first != last else int(cuts[1]) if len(cuts) > 2 else None
                if cut is not None:
                    held.append(batch.slice(0, cut))
                    yield from call(held)
                    batch, held, size = batch.slice(cut), [], 0
            held.append(batch)
            size += len(batch)
            last = tuple(batch.column(k)[-1].as_py() for k in keys)
        yield from call(held)

    def call(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(map(len, held)):
            table = pa.Table.from_batches(held).combine_chunks()
            yield from function(table, _cuts(table.to_batches()[0], keys))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _cuts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Where the key changes, with 0 and the number of rows."""
    new = np.zeros(len(batch) - 1, dtype=bool)
    for k in keys:
        values = batch.column(k).to_numpy(zero_copy_only=False)
        new |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(batch)]])


def in_blocks(df: DataFrame, members: Column, key: str, size: int) -> DataFrame:
    """Deal each group over blocks of about ``size`` rows, and pair the blocks.

    ``members`` is the number of rows of the group. A group of one block is left in
    one piece. In a larger group each row goes to every pair of blocks that holds
    its own, so that any two rows meet and no task gets the group whole. Columns
    ``block``, ``low`` and ``high`` are added; two rows of one block are to be
    compared where low = high, others where low < high.
    """
    blocks = F.ceil(members / F.lit(size)).cast("int")
    placed = df.withColumn("_blocks", blocks).withColumn("block", F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int"))
    return (placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a square table of links, the lowest row that it reaches over links."""
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root, len(root)).min(axis=1, initial=len(root)))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): a row (node, root) for each node.

    The root is the component's smallest node. Every round hangs each node's
    neighbours under the smallest of them, first the larger ones and then the
    smaller ones, until nothing changes. Rounds grow with the logarithm of the
    longest path. All links stay in tables; only a sum of hashes reaches the driver.
    The smallest neighbours are kept as a table of their own, so that Spark can split
    the join where a node has very many links.
    """
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = checkpointed(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = checkpointed(edges.groupBy("a").agg(F.min("b").alias("root")))
        joined = edges.join(least, "a")
        edges = checkpointed(joined.select("b", "root").union(joined.select("a", "root")).toDF("a", "b")
                             .where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = now
