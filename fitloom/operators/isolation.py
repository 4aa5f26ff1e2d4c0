"""How unusual rows are without labels: by how few random cuts set each apart from others.

Trees grow on a bounded sample, as a few hundred rows suffice to tell crowded from
empty regions. All rows are then rated where they lie, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.cleaning import quote

POOL_ROWS = 25_600


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays (tree, node): the children of node i are 2i + 1 and 2i + 2.

    ``column`` is -1 at a leaf; ``length`` is a leaf's number of cuts. ``usual`` is the
    mean number of cuts for the rows that a tree was grown on.
    """

    columns: tuple[str, ...]
    column: np.ndarray
    cut: np.ndarray
    length: np.ndarray
    usual: float


def expected_cuts(rows: int) -> float:
    """Mean number of random cuts that set one of this many rows apart."""
    return 2 * sum(1 / i for i in range(2, rows + 1)) if rows > 1 else 0.0


def grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the sample at random places of random columns, until rows are alone or alike, or ``depth`` is reached."""
    nodes = 2 ** (depth + 1) - 1
    column, cut, length = np.full(nodes, -1), np.zeros(nodes), np.zeros(nodes)
    open_ = [(0, 0, sample)]
    while open_:
        node, level, rows = open_.pop()
        least, most = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(least < most)
        if level == depth or not len(varied):
            length[node] = level + expected_cuts(len(rows))
            continue
        chosen = rng.choice(varied)
        column[node], cut[node] = chosen, most[chosen] - rng.random() * (most[chosen] - least[chosen])
        right = rows[:, chosen] >= cut[node]
        open_ += [(2 * node + 1, level + 1, rows[~right]), (2 * node + 2, level + 1, rows[right])]
    return column, cut, length


def fit_isolation(rows: DataFrame, key: str, columns: list[str], trees: int = 100, tree_rows: int = 256, seed: int = 42) -> IsolationForest:
    """Grow trees on a sample of at most ``POOL_ROWS`` keys, from which each tree draws ``tree_rows``.

    The keys are drawn by hash, so that reruns and other partitions give the same forest.
    Copies of a row count once. Rows with a null or non-finite value are left out.
    """
    values = rows.select(key, _values(columns).alias("values")).where(F.forall("values", _is_finite))
    place = F.pmod(F.xxhash64(F.lit(seed), quote(key)), F.lit(1 << 40))
    share = min(1.0, 2 * POOL_ROWS / max(1, values.count()))
    drawn = (values.where(place < int(share * (1 << 40))).groupBy(key).agg(F.min("values").alias("values"))
             .orderBy(place, key).limit(POOL_ROWS).select("values").toPandas())
    pool = np.array(drawn["values"].tolist(), dtype=float).reshape(-1, len(columns))
    rng = np.random.default_rng(seed)
    size = min(tree_rows, len(pool))
    depth = max(1, int(np.ceil(np.log2(max(2, size)))))
    grown = [grow_tree(pool[rng.choice(len(pool), size, replace=False)] if size else pool, depth, rng) for _ in range(trees)]
    column, cut, length = (np.stack(part) for part in zip(*grown, strict=True))
    return IsolationForest(tuple(columns), column, cut, length, expected_cuts(size))


def unusualness(forest: IsolationForest) -> Column:
    """From 0 to 1: about 0.5 for usual rows, near 1 for rows that few cuts set apart; null if a value is null or not finite."""

    @F.pandas_udf("double")
    def rate(values: pd.Series) -> pd.Series:
        table = np.array(values.tolist(), dtype=float).reshape(-1, len(forest.columns))
        rows, total = np.arange(len(table)), np.zeros(len(table))
        for column, cut, length in zip(forest.column, forest.cut, forest.length, strict=True):
            node = np.zeros(len(table), dtype=int)
            while (inner := column[node] >= 0).any():
                node = np.where(inner, 2 * node + 1 + (table[rows, column[node]] >= cut[node]), node)
            total += length[node]
        rated = 2.0 ** (-total / len(forest.column) / max(forest.usual, 1e-9))
        return pd.Series(rated).where(np.isfinite(table).all(axis=1))

    return rate(_values(list(forest.columns)))


def _values(columns: list[str]) -> Column:
    return F.array(*[F.col(quote(c)).cast("double") for c in columns])


def _is_finite(value: Column) -> Column:
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))
