"""Jobs that look behind tables and models, against SQL and plain computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from fitloom.operators.histories import latest_earlier
from fitloom.operators.hashing import hashed_features
from fitloom.operators.isolation import expected_cuts, fit_isolation, grow_tree, unusualness
from fitloom.operators.statistics import column_drift, fill_gaps, fold_rates


def test_earlier_rows_across_buckets(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 7 == 0], t) for i, t in enumerate(np.cumsum(np.tile([1, 10, 0, 11, 5], 60)).tolist())], "id long, who string, t long")
    got = {r.id: r.previous and r.previous.key for r in latest_earlier(rows.withColumn("t", F.timestamp_seconds("t")), "who", "t", "id", {}, 10).collect()}
    given = [tuple(r) for r in rows.collect()]
    for i, who, t in given:
        earlier = [(s, j) for j, other, s in given if other == who and t - 10 <= s < t]
        assert got[i] == (max(earlier)[1] if earlier else None)


def test_drift_examples(spark):
    table = lambda rows: spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {r.column: (r.train_missing, r.test_missing, r.distance) for r in column_drift(
        table([(1.0, -0.0, 1.0, None), (2.0, 0.0, 1.0, float("nan"))]), table([(2.0, 0.0, 5.0, 1.0), (3.0, 0.0, 6.0, None)]), list("abcd")).collect()}
    assert got == {"a": (0, 0, 0.5), "b": (0, 0, 0), "c": (0, 0, 1), "d": (1, 0.5, None)}
    empty = column_drift(table([]), table([(1.0, 1.0, 1.0, None)]), ["a", "d"]).orderBy("column").collect()
    assert [tuple(r) for r in empty] == [("a", None, 0, None), ("d", None, 1, None)]


def test_columns_without_values_and_single_folds(spark):
    rows = spark.createDataFrame([(1, "u", None, None, "c")], "id long, who string, x double, t string, label string")
    assert [tuple(r) for r in fill_gaps(rows, "who", ["x"], ["t"]).collect()] == [(1, "u", None, None, "c", [])]
    encoded, overall = fold_rates(rows, "id", "who", "label", ["c"])
    assert encoded.first().rates is None and {r.who: r.rates for r in overall.collect()} == {"u": [1.0], None: [1.0]}


def test_hashed_products_are_right_in_the_mean(spark):
    """Made-up texts: rows share one text of three, so their product is 1 on average."""
    rows = [(i, "same", f"b{i}", f"c{i}") for i in range(400)]
    found = hashed_features(spark.createDataFrame(rows, "id int, a string, b string, c string"), ["a", "b", "c"], 64).collect()
    table = np.zeros((400, 64))
    for r in found:
        table[r.id, r.slots] = r.weights
    products = table @ table.T
    assert products[~np.eye(400, dtype=bool)].mean() == pytest.approx(1, abs=0.25)
    assert np.abs(table).sum(axis=1).max() == 3


def test_a_tree_sets_every_row_apart():
    rng = np.random.default_rng(5)
    sample = rng.normal(size=(32, 3))
    column, cut, length = grow_tree(sample, 12, rng)
    for row in sample:
        node = level = 0
        inside = np.ones(len(sample), dtype=bool)
        while column[node] >= 0:
            right = row[column[node]] >= cut[node]
            inside &= (sample[:, column[node]] >= cut[node]) == right
            node, level = 2 * node + 1 + int(right), level + 1
        assert length[node] == pytest.approx(level + expected_cuts(int(inside.sum())))


def test_planted_events_are_the_most_unusual(spark):
    """Made-up events: a dense cloud, 10 events far from it, copies, and values that can't be rated."""
    rng = np.random.default_rng(7)
    cloud = [(i, *map(float, rng.normal(size=4))) for i in range(3_000)]
    far = [(10_000 + i, *map(float, rng.choice([-1, 1], 4) * rng.uniform(6, 9, 4))) for i in range(10)]
    odd = [(20_000, None, 0.0, 0.0, 0.0), (20_001, float("nan"), 0.0, 0.0, 0.0), (20_002, float("inf"), 0.0, 0.0, 0.0)]
    events = spark.createDataFrame([*cloud, *cloud[:500], *far, *odd], "id long, a double, b double, c double, d double")
    rate = lambda rows: rows.select("id", unusualness(fit_isolation(rows, "id", ["a", "b", "c", "d"])).alias("u")).collect()
    found = rate(events.repartition(5))
    assert len(found) == events.count()
    assert {r.id for r in found if r.u is None} == {20_000, 20_001, 20_002}
    rated = sorted((r for r in found if r.u is not None), key=lambda r: -r.u)
    assert {r.id for r in rated[:10]} == {r[0] for r in far}
    assert 0.3 < np.median([r.u for r in rated]) < 0.55
    assert sorted(rate(events.repartition(2)), key=str) == sorted(found, key=str)
    assert rate(events.limit(0)) == [] and len(rate(events.where("id = 1"))) == 2
