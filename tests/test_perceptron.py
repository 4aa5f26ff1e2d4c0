"""The perceptron's packed rows: the same fit as Spark's, without the cost of zeros."""

import pickle

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from fitloom.operators import perceptron
from fitloom.operators.perceptron import Perceptron, PerceptronModel, pack


def made_up_rows(n: int, levels: int) -> list[tuple]:
    """Two numbers and an indicator of a skewed level in each row; every third vector is dense."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(n):
        a, b, level = rng.normal(), rng.normal(), int(levels * rng.random() ** 3)
        sparse = Vectors.sparse(2 + levels, [0, 1, 2 + level], [a, b, 1.0])
        rows.append((float(int(a > 0) + (level % 2)), Vectors.dense(sparse.toArray()) if i % 3 == 0 else sparse))
    return rows


def test_a_fit_takes_the_steps_of_sparks_perceptron(spark, monkeypatch):
    monkeypatch.setattr(perceptron, "SMALL", 0)
    rows = spark.createDataFrame(made_up_rows(700, 40), ["label", "features"]).repartition(3).persist()
    settings = dict(layers=[42, 6, 5, 3], maxIter=8, blockSize=32, seed=3)
    ours, theirs = (kind(**settings).fit(rows) for kind in (Perceptron, MultilayerPerceptronClassifier))
    np.testing.assert_allclose(ours.weights.toArray(), theirs.weights.toArray(), rtol=1e-6, atol=1e-8)
    assert ours.getMaxIter() == 8 and not ours.isSet(ours.initialWeights)
    rows.unpersist()


def test_wide_rows_are_scored_as_by_sparks_model(spark, monkeypatch):
    rows = spark.createDataFrame(made_up_rows(500, 40), ["label", "features"]).repartition(3).persist()
    model = Perceptron(layers=[42, 6, 5, 3], maxIter=8, seed=3).fit(rows)
    assert isinstance(model, PerceptronModel)
    found = []
    for wide in (1_000, 0):
        monkeypatch.setattr(perceptron, "WIDE", wide)
        scored = model.transform(rows)
        assert ("ArrowEvalPython" in scored._jdf.queryExecution().executedPlan().toString()) == (wide == 0)
        found.append(scored.collect())
    assert [r.prediction for r in found[0]] == [r.prediction for r in found[1]]
    for column in ("rawPrediction", "probability"):
        np.testing.assert_allclose(*[[r[column].toArray() for r in rows_found] for rows_found in found], rtol=1e-9, atol=1e-12)
    rows.unpersist()


def packed_rows(vectors: list, labels: list[float], block: int = 128):
    return pack(pa.RecordBatch.from_pydict({
        "label": labels,
        "indices": pa.array([v.indices.tolist() if hasattr(v, "indices") else None for v in vectors], pa.list_(pa.int32())),
        "values": [v.values.tolist() for v in vectors]}), block)


def test_packed_rows_do_not_grow_with_the_levels():
    def size(levels: int) -> int:
        found = [v for _, v in made_up_rows(600, levels)]
        return len(pickle.dumps(packed_rows(found, [0.0] * len(found))))

    assert size(5_000) < 1.5 * size(50)
    assert size(5_000) < 64 * 600  # an indicator takes no more room than its place


def test_rare_features_add_the_same_gradient_as_common_ones(monkeypatch):
    rng = np.random.default_rng(8)
    layers, vectors = [402, 7, 6, 3], []
    for i in range(500):
        rare = np.unique(rng.integers(2, 402, i % 4))
        vectors.append(Vectors.sparse(402, [0, 1, *rare.tolist()], [*rng.normal(size=2), *(rng.normal(size=len(rare)) if i % 2 else np.ones(len(rare)))]))
    labels = rng.integers(0, 3, 500).astype(float).tolist()
    weights = rng.normal(size=402 * 7 + 7 + 7 * 6 + 6 + 6 * 3 + 3)
    losses, gradients = [], []
    for common in (0.05, 0.0):
        monkeypatch.setattr(perceptron, "COMMON", common)
        chunk = packed_rows(vectors, labels, 32)
        assert bool(chunk.entries) == (common > 0)
        gradients.append(np.zeros(len(weights)))
        losses.append(perceptron.add_gradient(chunk, weights, layers, gradients[-1], perceptron.Scratch()))
    np.testing.assert_allclose(losses[0], losses[1], rtol=1e-12)
    np.testing.assert_allclose(*gradients, rtol=1e-9, atol=1e-12)
