"""Split properties: exact sizes, disjointness, repeatability, skewed copies."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fitloom.operators import splits as S


def _keys(spark, rows):
    return spark.createDataFrame([(k,) for k in rows], "k long")


def test_exact_split_of_eleven_rows(spark):
    df = S.number_copies(_keys(spark, range(11)), "k")
    out = S.split_exact(df, "k", 0.8, 123).collect()
    assert sum(r.split == "train" for r in out) == 8
    assert sum(r.split == "test" for r in out) == 3


def test_exact_split_of_nothing(spark):
    df = S.number_copies(_keys(spark, []), "k")
    assert S.split_exact(df, "k", 0.8, 123).count() == 0


def test_exact_share_uses_exact_arithmetic():
    assert S.exact_share(5, 0.8) == 4
    assert S.exact_share(11, 0.8) == 8
    assert all(S.exact_share(n, 0.8) == (4 * n) // 5 for n in range(2000))


def test_hot_key_copies_are_numbered_and_split_exactly(spark, monkeypatch):
    # One key holds most rows; small chunks force the salted expansion path.
    monkeypatch.setattr(S, "COPY_CHUNK", 7)
    rows = [1] * 60 + list(range(2, 22)) + [5, 5]
    df = _keys(spark, rows)
    numbered = S.number_copies(df, "k")
    got = sorted((r.k, r._occ) for r in numbered.collect())
    want = sorted((k, i) for k in set(rows) for i in range(rows.count(k)))
    assert got == want
    out = S.split_exact(numbered, "k", 0.8, 123)
    assert out.where(F.col("split") == "train").count() == (4 * len(rows)) // 5
    per_key = {r.k: r.n for r in out.groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert per_key == {k: rows.count(k) for k in set(rows)}


def test_radix_selection_agrees_with_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(S, "EXACT_TAIL", 3)
    monkeypatch.setattr(S, "RADIX_BITS", 4)
    df = S.number_copies(_keys(spark, list(range(300)) + [7, 7, 7]), "k")
    out = {(r.k, r._occ): r.split for r in S.split_exact(df, "k", 0.8, 123).collect()}
    hashed = df.withColumn("h", S.exact_rank_hash(F.col("k"), F.col("_occ"), 123)).collect()
    order = sorted(hashed, key=lambda r: (r.h, r.k, r._occ))
    k = (4 * len(order)) // 5
    want = {(r.k, r._occ): ("train" if i < k else "test") for i, r in enumerate(order)}
    assert out == want


def test_exact_split_ignores_partitioning(spark):
    base = S.number_copies(_keys(spark, list(range(500)) + [3, 3]), "k")
    a = {(r.k, r._occ, r.split) for r in S.split_exact(base, "k", 0.8, 123).collect()}
    b = {(r.k, r._occ, r.split) for r in S.split_exact(base.repartition(13), "k", 0.8, 123).collect()}
    assert a == b


def test_fraction_split_is_per_key_and_repeatable(spark):
    df = _keys(spark, list(range(4000)) + [10] * 5)
    a = S.split_fraction(df, "k", 0.7, 42)
    b = S.split_fraction(df.repartition(17), "k", 0.7, 42)
    assert sorted(a.collect()) == sorted(b.collect())
    sides = a.groupBy("k").agg(F.countDistinct("split").alias("n"))
    assert sides.where(F.col("n") > 1).count() == 0
    keys = a.select("k", "split").distinct()
    share = keys.where(F.col("split") == "train").count() / keys.count()
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / keys.count())


def test_predefined_split_checks_schemas(spark):
    a = spark.createDataFrame([(1, 0.0)], "id long, label double")
    b = spark.createDataFrame([(2, 0.0)], "id long, y double")
    with pytest.raises(ValueError, match="column 1"):
        S.split_predefined(a, b)
    c = spark.createDataFrame([(2, 1)], "id long, label int")
    with pytest.raises(ValueError, match="label"):
        S.split_predefined(a, c)
    out = S.split_predefined(a, a.withColumn("id", F.lit(5).cast("long")))
    assert sorted((r.id, r.split) for r in out.collect()) == [(1, "train"), (5, "test")]


def test_holdout_complement_keeps_copies(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], "k long, v string")
    train = spark.createDataFrame([(1,), (1,)], "k long")
    got = sorted(tuple(r) for r in S.holdout_complement(df, train, "k").collect())
    assert got == [(2, "b"), (2, "b"), (3, "c")]


def test_attach_labels_pairs_by_key(spark):
    pred = spark.createDataFrame([(2, 1.0), (1, 0.0), (9, 1.0)], "k long, prediction double")
    lab = spark.createDataFrame([(1, 0.0), (2, 0.0), (4, 1.0)], "k long, label double")
    got = sorted(tuple(r) for r in S.attach_labels(pred, lab, "k").collect())
    assert got == [(1, 0.0, 0.0), (2, 1.0, 0.0)]


def test_training_layout_ignores_input_partitioning(spark):
    rows = [(k % 37, float(k)) for k in range(600)] + [(5, 5.0)] * 40
    df = spark.createDataFrame([(k, float(k % 3)) for k, _ in rows], "k long, v double")

    def layout(frame):
        laid = S.number_copies(frame, "k", partitions=4)
        return [tuple(r) for r in laid.withColumn("pid", F.spark_partition_id()).collect()]

    a = layout(df)
    assert a == layout(df.repartition(9)) == layout(df.coalesce(1))
    assert len(a) == len(rows)
