"""The forest's packed rows: the same trees as Spark's, without the cost of zeros."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.linalg import Vectors

from fitloom.operators import forest
from fitloom.operators.forest import Bins, Forest, pack


def made_up_rows(n: int, levels: int) -> list[tuple]:
    """Two numbers and an indicator of a skewed level in each row; every third vector is dense."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(n):
        a, b, level = round(rng.normal(), 2), float(rng.integers(3)), int(levels * rng.random() ** 3)
        sparse = Vectors.sparse(2 + levels, [0, 1, 2 + level], [a, b, 1.0])
        rows.append((float(int(a > 0.3) + (level % 2 or b > 1)), Vectors.dense(sparse.toArray()) if i % 3 == 0 else sparse))
    return rows


@pytest.fixture
def packed(monkeypatch):
    monkeypatch.setattr(forest, "LARGE", 0)
    monkeypatch.setattr(forest, "ROWS_PER_CHUNK", 100)


def test_a_tree_on_all_features_is_sparks_tree(spark, packed):
    rows = spark.createDataFrame(made_up_rows(900, 40), ["label", "features"]).repartition(3).persist()
    ours, theirs = (kind(numTrees=1, bootstrap=False, maxDepth=4, maxBins=16, seed=3).fit(rows) for kind in (Forest, RandomForestClassifier))
    assert ours.toDebugString.split("\n", 1)[1] == theirs.toDebugString.split("\n", 1)[1]
    np.testing.assert_allclose(ours.featureImportances.toArray(), theirs.featureImportances.toArray())
    rows.unpersist()


def test_a_forest_repeats_and_survives_saving(spark, packed, tmp_path):
    rows = spark.createDataFrame(made_up_rows(900, 40), ["label", "features"]).repartition(3).persist()
    first, second = (Forest(numTrees=5, seed=3).fit(rows) for _ in range(2))
    first.save(f"{tmp_path}/forest")
    loaded = RandomForestClassificationModel.load(f"{tmp_path}/forest")
    assert first.getNumTrees == 5 and len({tree.toDebugString.split("\n", 1)[1] for tree in first.trees}) > 1
    found = [[tuple(r) for r in m.transform(rows).select("probability", "prediction").collect()] for m in (first, second, loaded)]
    assert found[0] == found[1] == found[2]
    rows.unpersist()


def test_packed_rows_do_not_grow_with_the_levels():
    def size(levels: int) -> int:
        found = [v for _, v in made_up_rows(600, levels)]
        table = pa.RecordBatch.from_pydict({
            "label": [0.0] * len(found),
            "indices": pa.array([v.indices.tolist() if hasattr(v, "indices") else None for v in found], pa.list_(pa.int32())),
            "values": [v.values.tolist() for v in found]})
        bins = Bins([np.array([0.5])] * (2 + levels), np.full(2 + levels, 2), np.zeros(2 + levels, int))
        return len(pickle.dumps(pack(table, bins)))

    assert size(5_000) < 1.5 * size(50)
