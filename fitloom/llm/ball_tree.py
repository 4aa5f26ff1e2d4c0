"""Exact search for the largest inner products, by ball trees and a shared bound."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fitloom.llm.vectors import answers, keep_best, matrix, ranked, search_shards, usable_vectors
from fitloom.sources.storage import checkpointed

LEAF = 128


class BallTree:
    """Balls around halves of halves of the rows, down to leaves of at most 128 rows."""

    def __init__(self, rows: np.ndarray):
        self.rows = np.arange(len(rows))
        self.nodes: list[tuple[int, int, np.ndarray, float, int, int]] = []
        self._grow(rows, 0, len(rows))

    def _grow(self, rows: np.ndarray, low: int, high: int) -> int:
        own = rows[self.rows[low:high]]
        center = own.mean(axis=0)
        apart = np.linalg.norm(own - center, axis=1)
        node = len(self.nodes)
        self.nodes.append(())
        left = right = -1
        if high - low > LEAF:
            far = own[np.argmax(apart)]
            other = own[np.argmax(np.linalg.norm(own - far, axis=1))]
            middle = (high - low) // 2
            self.rows[low:high] = self.rows[low:high][np.argpartition(own @ (other - far), middle)]
            left, right = self._grow(rows, low, low + middle), self._grow(rows, low + middle, high)
        self.nodes[node] = (low, high, center, float(apart.max()), left, right)
        return node


def search_tree(tree: BallTree, ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                least: np.ndarray, leaves: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The k largest inner products of each query, among those that reach ``least``.

    No row of a ball has a larger product than its center's plus the radius times the query's length. The
    node with the highest such bound comes first, for all queries that it may still improve.
    With ``leaves``, the search ends after so many leaves and gives a first lower bound.
    """
    best_ids, best = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
    least = least.copy()
    lengths = np.linalg.norm(queries, axis=1)

    def bound(node: int, active: np.ndarray) -> np.ndarray:
        _, _, center, radius, *_ = tree.nodes[node]
        top = queries[active] @ center + lengths[active] * radius
        return top + 1e-9 * (np.abs(top) + lengths[active] * radius + 1)

    everyone = np.arange(len(queries))
    top = bound(0, everyone)
    heap = [(-top.max(), 0, everyone, top)]
    while heap and leaves != 0:
        _, node, active, top = heappop(heap)
        active = active[top >= least[active]]
        if not len(active):
            continue
        low, high, _, _, left, right = tree.nodes[node]
        if left >= 0:
            for child in (left, right):
                top = bound(child, active)
                heappush(heap, (-top.max(), child, active, top))
            continue
        own = tree.rows[low:high]
        scores = queries[active] @ rows[own].T
        scores[ids[own] == query_ids[active][:, None]] = -np.inf
        better = (scores >= least[active][:, None]).any(axis=1)
        active, scores = active[better], scores[better]
        names = np.broadcast_to(ids[own], scores.shape)
        best_ids[active], best[active] = keep_best(np.hstack([best_ids[active], names]), np.hstack([best[active], scores]), k)
        least[active] = np.maximum(least[active], best[active, -1])
        leaves = leaves and leaves - 1
    return best_ids, best


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The k rows with the largest inner product with each query, exactly.

    ``vectors`` and ``queries`` have vec_id and embedding; a row doesn't answer itself.
    Each component x counts as floor(``scale`` * x), so scores are whole numbers; they
    are exact as long as products stay below 2 ** 53.

    Every shard first looks into a few leaves of its tree. The kth best score of all
    shards together is a bound that every shard then starts with, so that a shard
    without good rows is left early.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id; all
    rows, if there are fewer than k. Vectors that are null or have null or non-finite
    components take no part; zero vectors do.
    """
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    rows, asked = (usable_vectors(t, zero=True).select("vec_id", whole.alias("embedding")) for t in (vectors, queries))

    def search(leaves: int | None):
        def run(ids: np.ndarray, held: np.ndarray, queries: pa.Table) -> Iterator[pa.RecordBatch]:
            wanted, query_ids = matrix(queries.column("embedding")), queries.column("vec_id").to_numpy()
            least = queries.column("least").to_numpy() if "least" in queries.column_names else np.full(len(wanted), -np.inf)
            yield answers(query_ids, *search_tree(BallTree(held), ids, held, query_ids, wanted, k, least, leaves))

        return run

    schema = "query_id long, vec_id long, score double"
    first = ranked(search_shards(rows, asked, search(4), schema), k, F.col("score"))
    bound = (first.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).otherwise(float("-inf")).alias("least")))
    bounded = checkpointed(asked.join(bound, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf")))))
    return ranked(search_shards(rows, bounded, search(None), schema), k, F.col("score").cast("long"))
