"""Why a forest chose a class: what each feature added on the way down its trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType


class Tree:
    """Nodes of one tree as arrays; a leaf leads to itself."""

    def __init__(self, root):
        self.feature, self.threshold, self.left, self.right, self.shares = [], [], [], [], []
        self._add(root)
        self.shares = np.array(self.shares)
        self.feature, self.threshold, self.left, self.right = map(np.array, (self.feature, self.threshold, self.left, self.right))

    def _add(self, node) -> int:
        at = len(self.feature)
        counts = np.array(list(node.impurityStats().stats()))
        self.shares.append(counts / counts.sum())
        inner = node.getClass().getSimpleName() == "InternalNode"
        self.feature.append(node.split().featureIndex() if inner else 0)
        self.threshold.append(node.split().threshold() if inner else 0.0)
        self.left.append(at)
        self.right.append(at)
        if inner:
            self.left[at], self.right[at] = self._add(node.leftChild()), self._add(node.rightChild())
        return at


def explain_forest(forest, rows: DataFrame, features: str, chosen: str, keep: list[str]) -> DataFrame:
    """Split the probability of each row's chosen class among the features.

    ``features`` is an array of numbers and ``chosen`` the index of a class; features must be numbers,
    not categories. Returns the columns of ``keep``, ``probability``, ``base`` (the mean share of the class in
    the roots) and ``contributions``, one for each feature: what the splits on it added to the share,
    as a mean over the trees. Base and contributions add up to the probability. The
    forest's nodes go to every task; their number depends on its trees and depth alone.
    """
    trees = [Tree(tree._call_java("rootNode")) for tree in forest.trees]
    width = forest.numFeatures

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, of = len(batch), np.arange(len(batch))
            values = batch.column(features).flatten().to_numpy(zero_copy_only=False).reshape(n, width)
            label = batch.column(chosen).to_numpy(zero_copy_only=False).astype(int)
            credits, base = np.zeros((n, width)), np.zeros(n)
            for tree in trees:
                at = np.zeros(n, int)
                base += tree.shares[0, label]
                while True:
                    by = tree.feature[at]
                    below = np.where(values[of, by] <= tree.threshold[at], tree.left[at], tree.right[at])
                    if (below == at).all():
                        break
                    np.add.at(credits, (of, by), tree.shares[below, label] - tree.shares[at, label])
                    at = below
            base, credits = base / len(trees), credits / len(trees)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(base + credits.sum(axis=1)), pa.array(base),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(credits.ravel()))],
                [*keep, "probability", "base", "contributions"])

    schema = rows.select(*keep).schema
    for name, kind in (("probability", "double"), ("base", "double"), ("contributions", ArrayType(DoubleType()))):
        schema = schema.add(name, kind)
    return rows.select(*dict.fromkeys([*keep, features, chosen])).mapInArrow(run, schema)
