"""A random forest whose fit takes wide, sparse rows.

Spark's own forest keeps a number for every feature of every row, zeros included.
Indicators of a column's levels are nearly all zeros, and levels grow with the table, so
that memory grows with its square. Here rows are packed into chunks that hold only what is not
zero. All trees grow by a level in each pass: tasks count classes by the bins of the features
drawn for each node, the cluster adds the counts up by tree and finds the best splits. Thresholds,
impurity, draws of rows and features, the settings and the fitted model are Spark's. Smaller
tables are left to Spark's own fit.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.sparse_rows import filled_values, tables, vector_parts

LARGE = 50_000_000         # values, zeros included, from which rows are packed
ROWS_PER_CHUNK = 1 << 15
COMMON = 0.05              # share of a chunk's rows from which a feature is held as a column of a matrix
THRESHOLD_ROWS = 10_000    # rows, at least, whose values give the thresholds, as in Spark's forest
LEAF = (0.0, -1, 0)        # gain, feature and cut of a node without a split


class Bins(NamedTuple):
    """Thresholds of each feature; a value lies in the bin of the first threshold that is not below it."""

    thresholds: list[np.ndarray]
    counts: np.ndarray         # bins of each feature
    zero: np.ndarray           # the bin of 0.0


class Chunk(NamedTuple):
    """Binned rows: ``matrix`` has a row for each of the features ``common``; the others that are not zero are entries."""

    labels: np.ndarray
    common: np.ndarray
    matrix: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    bins: np.ndarray


class Tree(NamedTuple):
    """A growing tree. Node 1 is the root, and node n has the children 2n (left) and 2n + 1.

    Values in bins up to ``cuts`` of a node's feature go left; nodes without a split have feature -1.
    ``open`` are the nodes to split next, each by one of its features in ``drawn``.
    """

    features: np.ndarray
    cuts: np.ndarray
    open: np.ndarray
    drawn: np.ndarray


def thresholds(values: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` thresholds between ascending ``values``, for bins of about equal counts."""
    middles = (values[:-1] + values[1:]) / 2
    if len(middles) <= most:
        return middles
    stride = counts.sum() / (most + 1)
    found, target, reached = [], stride, np.cumsum(counts)
    for i in range(1, len(values)):
        if abs(reached[i - 1] - target) < abs(reached[i] - target):
            found.append(middles[i - 1])
            target += stride
    return np.array(found[:most])


def fit_bins(parts: DataFrame, rows: int, width: int, max_bins: int, seed: int) -> Bins:
    """Bins of all features, from a draw of rows whose size does not grow with the table."""
    share = min(1.0, max(max_bins ** 2, THRESHOLD_ROWS) / rows)

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, features, values = filled_values(batch)
            yield pa.RecordBatch.from_pydict({"feature": features.astype(np.int32), "value": values})

    drawn = parts.sample(share, seed) if share < 1 else parts
    found = drawn.mapInArrow(filled, "feature int, value double").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")).toArrow()
    features, values, counts = (found[c].to_numpy() for c in ("feature", "value", "n"))
    order = np.lexsort((values, features))
    features, values, counts = features[order], values[order], counts[order]
    cuts = [np.empty(0)] * width
    starts = np.flatnonzero(np.diff(features, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(features)]):
        own, n = values[start:end], counts[start:end]
        zeros = share * rows - n.sum()
        if zeros > 0.5:
            at = np.searchsorted(own, 0.0)
            own, n = np.insert(own, at, 0.0), np.insert(n.astype(float), at, zeros)
        cuts[features[start]] = thresholds(own, n, max_bins - 1)
    return Bins(cuts, np.array([len(c) + 1 for c in cuts]), np.array([np.searchsorted(c, 0.0) for c in cuts]))


def pack(table: pa.RecordBatch, bins: Bins) -> Chunk:
    """A chunk from a table of ``vector_parts``."""
    rows, features, values = filled_values(table)
    kind = np.min_scalar_type(int(bins.counts.max()))
    order = np.argsort(features, kind="stable")
    rows, features, values = rows[order].astype(np.int32), features[order].astype(np.int32), values[order]
    starts = np.flatnonzero(np.diff(features, prepend=-1))
    placed = np.zeros(len(values), kind)
    often = np.zeros(len(values), bool)
    common, columns = [], []
    lowest = np.array([c[0] if len(c) else math.inf for c in bins.thresholds])
    placed[:] = values > lowest[features]
    for start, end in zip(starts, [*starts[1:], len(features)]):
        feature = features[start]
        if bins.counts[feature] > 2:
            placed[start:end] = np.searchsorted(bins.thresholds[feature], values[start:end])
        if end - start >= COMMON * table.num_rows:
            column = np.full(table.num_rows, bins.zero[feature], kind)
            column[rows[start:end]] = placed[start:end]
            common.append(feature)
            columns.append(column)
            often[start:end] = True
    matrix = np.array(columns, kind).reshape(len(common), table.num_rows)
    return Chunk(table["label"].to_numpy().astype(np.int32), np.array(common, np.int32), matrix, rows[~often], features[~often], placed[~often])


def nodes_of(chunk: Chunk, tree: Tree, zero: np.ndarray, depth: int) -> np.ndarray:
    """The node that each row has reached after ``depth`` splits."""
    nodes = np.ones(len(chunk.labels), np.int32)
    columns = np.full(len(zero) + 1, -1, np.int32)  # the last place is for nodes without a split
    columns[chunk.common] = np.arange(len(chunk.common))
    for _ in range(depth):
        features = tree.features[nodes]
        bins = zero[features]
        column = columns[features]
        held = np.flatnonzero(column >= 0)
        bins[held] = chunk.matrix[column[held], held]
        met = features[chunk.rows] == chunk.features
        bins[chunk.rows[met]] = chunk.bins[met]
        nodes = np.where(features < 0, nodes, 2 * nodes + (bins > tree.cuts[nodes]))
    return nodes


def count_classes(chunks: list[Chunk], tree: Tree, bins: Bins, depth: int, classes: int, draws: list[np.random.Generator | None]) -> np.ndarray:
    """Drawn rows by class: first those of each open node, then those in each bin of its drawn features.

    Of features that are mostly zero, the bin of zero lacks the zeros.
    """
    n = len(tree.open)
    sizes = bins.counts[tree.drawn]
    firsts = n + np.cumsum(sizes).reshape(sizes.shape) - sizes
    place = np.full(len(tree.features), n, np.int32)
    place[tree.open] = np.arange(n)
    first = np.full((n + 1, len(bins.counts)), -1, np.int32)
    first[np.arange(n)[:, None], tree.drawn] = firsts
    total = np.zeros((n + int(sizes.sum())) * classes)
    wanted = (first >= 0).any(axis=0)
    for chunk, draw in zip(chunks, draws):
        weights = np.ones(len(chunk.labels)) if draw is None else draw.poisson(1.0, len(chunk.labels)).astype(float)
        at = place[nodes_of(chunk, tree, bins.zero, depth)]
        inside = np.flatnonzero((at < n) & (weights > 0))
        total += np.bincount(at[inside] * classes + chunk.labels[inside], weights[inside], len(total))
        for feature, column in zip(chunk.common, chunk.matrix):
            if wanted[feature]:
                start = first[:, feature][at]
                met = np.flatnonzero(start >= 0)
                total += np.bincount((start[met] + column[met]) * classes + chunk.labels[met], weights[met], len(total))
        start = first[at[chunk.rows], chunk.features]
        met = np.flatnonzero(start >= 0)
        rows = chunk.rows[met]
        total += np.bincount((start[met] + chunk.bins[met]) * classes + chunk.labels[rows], weights[rows], len(total))
    return total


def gini(counts: np.ndarray) -> np.ndarray:
    """Impurity, summed in the order of classes as Spark does, so that equal gains stay equal."""
    shares = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    impurity = np.ones(counts.shape[:-1])
    for k in range(counts.shape[-1]):
        impurity = impurity - shares[..., k] * shares[..., k]
    return impurity


def best_splits(total: np.ndarray, tree: Tree, bins: Bins, classes: int, least: int, least_gain: float) -> list[tuple]:
    """Each open node's (gain, feature, cut) and the class counts of itself, its left and its right child.

    The feature is -1 where no split gains.
    """
    total = total.reshape(-1, classes)
    found, at = [], len(tree.open)
    for counts, drawn in zip(total, tree.drawn):
        sizes = bins.counts[drawn]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        own = total[at:at + ends[-1]]
        at += ends[-1]
        own[starts + bins.zero[drawn]] += counts - np.add.reduceat(own, starts)
        left = np.cumsum(own, axis=0)
        left -= np.repeat(left[starts] - own[starts], sizes, axis=0)
        right = counts - left
        n, m = left.sum(axis=1), right.sum(axis=1)
        gains = gini(counts) - n / counts.sum() * gini(left) - m / counts.sum() * gini(right)
        gains[(n < least) | (m < least) | (gains < least_gain)] = -1
        gains[ends - 1] = -1
        best = int(np.argmax(gains))
        slot = int(np.searchsorted(ends, best, side="right"))
        split = (int(drawn[slot]), int(best - starts[slot])) if gains[best] > 0 else (-1, 0)
        found.append(((float(gains[best]), *split), counts, left[best], right[best]))
    return found


class Forest(RandomForestClassifier):
    """Spark's random forest classifier, fitted on packed rows; the fitted model is Spark's own."""

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        label, trees, depth = self.getLabelCol(), self.getNumTrees(), self.getMaxDepth()
        parts = vector_parts(dataset, self.getFeaturesCol(), label)
        rows, top = parts.agg(F.count(F.lit(1)), F.max("label")).first()
        first = dataset.select(self.getFeaturesCol()).first()
        width = first[0].size if first else 0
        if rows * width <= LARGE or self.getFeatureSubsetStrategy() != "auto":
            return super()._fit(dataset)
        classes = max(int(top) + 1, len(dataset.schema[label].metadata.get("ml_attr", {}).get("vals", [])))
        seed, context = self.getSeed() & 0xFFFFFFFF, dataset.sparkSession.sparkContext
        least, least_gain = self.getMinInstancesPerNode(), self.getMinInfoGain()
        drawn = math.ceil(math.sqrt(width)) if trees > 1 else width
        bootstrap = self.getBootstrap()
        bins = fit_bins(parts, rows, width, self.getMaxBins(), seed)
        sent = context.broadcast(bins)

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in tables(batches, ROWS_PER_CHUNK):
                yield pa.RecordBatch.from_pydict({"chunk": [pickle.dumps(pack(table, sent.value), protocol=5)]})

        chunks = parts.mapInArrow(packed, "chunk binary").rdd.map(lambda row: bytes(row.chunk)).persist(StorageLevel.MEMORY_AND_DISK)
        random = np.random.default_rng(seed)
        nodes = [{} for _ in range(trees)]  # by number: (gain, feature, cut) and class counts
        growing = {k: np.array([1]) for k in range(trees)}
        try:
            for level in range(depth):
                plan = context.broadcast({k: _tree(nodes[k], 2 << depth, at, np.array([np.sort(random.choice(width, drawn, replace=False)) for _ in at]))
                                          for k, at in growing.items()})

                def counted(part: int, held: Iterator[bytes]) -> Iterator[tuple[int, np.ndarray]]:
                    own = [pickle.loads(chunk) for chunk in held]
                    for k, tree in plan.value.items() if own else ():
                        draws = [np.random.default_rng([seed, k, part, i]) if bootstrap else None for i in range(len(own))]
                        yield k, count_classes(own, tree, sent.value, level, classes, draws)

                def split(pair: tuple[int, np.ndarray]) -> tuple[int, list[tuple]]:
                    return pair[0], best_splits(pair[1], plan.value[pair[0]], sent.value, classes, least, least_gain)

                found = chunks.mapPartitionsWithIndex(counted).reduceByKey(np.add, len(growing)).map(split).collect()
                following = {}
                for k, splits in found:
                    children = []
                    for at, (chosen, counts, left, right) in zip(growing[k].tolist(), splits):
                        nodes[k][at] = chosen, counts
                        if chosen[1] >= 0:
                            for child, its in ((2 * at, left), (2 * at + 1, right)):
                                nodes[k][child] = LEAF, its
                                if level + 1 < depth and np.count_nonzero(its) > 1:
                                    children.append(child)
                    if children:
                        following[k] = np.array(children)
                plan.destroy()
                growing = dict(sorted(following.items()))
                if not growing:
                    break
        finally:
            chunks.unpersist()
            sent.destroy()
        return self._copyValues(_model([_root(grown, bins) for grown in nodes], width, classes))


def _tree(nodes: dict[int, tuple], size: int, at: np.ndarray, drawn: np.ndarray) -> Tree:
    features, cuts = np.full(size, -1, np.int32), np.zeros(size, np.int32)
    for number, ((_, feature, cut), _) in nodes.items():
        features[number], cuts[number] = feature, cut
    return Tree(features, cuts, at, drawn)


def _root(nodes: dict[int, tuple], bins: Bins):
    """Spark's root node of a finished tree; two leaves of one class become one."""
    jvm, gateway = SparkContext._active_spark_context._jvm, SparkContext._active_spark_context._gateway
    ml, mllib = jvm.org.apache.spark.ml.tree, jvm.org.apache.spark.mllib.tree.impurity

    def build(number: int) -> tuple:
        """The node, and its class if it is a leaf."""
        (gain, feature, cut), counts = nodes[number]
        stats = gateway.new_array(gateway.jvm.double, len(counts))
        for i, count in enumerate(counts.tolist()):
            stats[i] = count
        stats = mllib.GiniCalculator(stats, int(counts.sum()))
        kind, impurity = float(np.argmax(counts)), float(gini(counts))
        if feature >= 0:
            (low, a), (high, b) = build(2 * number), build(2 * number + 1)
            if a is None or a != b:
                split = ml.ContinuousSplit(feature, float(bins.thresholds[feature][cut]))
                return ml.InternalNode(kind, impurity, gain, low, high, split, stats), None
        return ml.LeafNode(kind, impurity, stats), kind

    return build(1)[0]


def _model(roots: list, width: int, classes: int) -> RandomForestClassificationModel:
    """Spark's model of finished trees."""
    jvm, gateway = SparkContext._active_spark_context._jvm, SparkContext._active_spark_context._gateway
    kinds = jvm.org.apache.spark.ml.classification
    trees = gateway.new_array(kinds.DecisionTreeClassificationModel, len(roots))
    for i, root in enumerate(roots):
        trees[i] = kinds.DecisionTreeClassificationModel(root, width, classes)
    return RandomForestClassificationModel(kinds.RandomForestClassificationModel(trees, width, classes))
