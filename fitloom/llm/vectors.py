"""Searches of a set of query vectors against all rows, shard by shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from fitloom.llm.grouping import map_groups
from fitloom.sources.storage import checkpointed

SHARD_VALUES = 4_000_000


def usable_vectors(vectors: DataFrame, zero: bool) -> DataFrame:
    """Vectors of finite components: vec_id and embedding, as doubles.

    Null and empty vectors and those with null or non-finite components are left
    out, as are zero vectors unless ``zero``. If lengths differ, the most common one counts.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    good = F.forall("embedding", finite) & (F.size("embedding") > 0)
    if not zero:
        good = good & F.exists("embedding", lambda x: x != 0)
    rows = checkpointed(vectors.where("vec_id is not null").where(good)
                        .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == length.n) if length else rows


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as a table of numbers."""
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _once(part: pa.Table) -> pa.Table:
    """The rows without those that repeat an id."""
    first = np.unique(part.column("vec_id").to_numpy(), return_index=True)[1]
    return part if len(first) == len(part) else part.take(pa.array(first))


def search_shards(vectors: DataFrame, queries: DataFrame, search: Callable[[np.ndarray, np.ndarray, pa.Table], Iterator[pa.RecordBatch]],
                  schema: str) -> DataFrame:
    """Let every block of queries meet every shard of the vectors.

    Both sides are cut so that a task holds a bounded number of values; a small table
    is still cut into enough shards to keep the cluster's cores busy. ``search`` gets the shard's
    ids and vectors, and the queries with all their columns. Rows that repeat an id
    meet in one shard and count once.
    """
    first = vectors.select(F.size("embedding")).head()
    rows = max(1, SHARD_VALUES // (first[0] if first else 1))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n = vectors.count()
    shards = max(-(-n // rows), min(cores, -(-n // 2_000)), 1)
    blocks = max(1, -(-queries.count() // rows))
    extra = [c for c in queries.columns if c not in ("vec_id", "embedding")]
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = vectors.select("vec_id", "embedding", F.lit(False).alias("asked"), dealt(shards).alias("shard"), every(blocks).alias("block"))
    asked = queries.select("vec_id", "embedding", *extra, F.lit(True).alias("asked"), dealt(blocks).alias("block"), every(shards).alias("shard"))

    def run(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            part = table.slice(low, high - low)
            asked = part.column("asked")
            queries, rows = _once(part.filter(asked)), _once(part.filter(pc.invert(asked)))
            if len(queries) and len(rows):
                yield from search(rows.column("vec_id").to_numpy(), matrix(rows.column("embedding")), queries)

    return map_groups(held.unionByName(asked, allowMissingColumns=True), ["shard", "block"], run, schema, rows=1)


def keep_best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def ranked(found: DataFrame, k: int, score: Column) -> DataFrame:
    """The k best of all shards for each query: query_id, rank (from 1), vec_id and score."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", score.alias("score")))


def answers(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """Found rows in long form; an id below 0 with a score of minus infinity stands for none."""
    real = np.isfinite(scores)
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, ids.shape[1])[real.ravel()]), pa.array(ids[real]), pa.array(scores[real])],
                                      ["query_id", "vec_id", "score"])
