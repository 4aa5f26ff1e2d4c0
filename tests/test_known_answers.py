"""Small cases with known answers, built by each test from a handful of rows."""

from __future__ import annotations

import math

import pytest

from fitloom.functions import metrics as M
from fitloom.functions.cleaning import repair_number, row_mean
from fitloom.operators import columns as C
from fitloom.operators.encoding import fit_label_indexer, one_hot_block


def test_repair_reads_decimal_commas_and_rejects_garbage(spark):
    df = spark.createDataFrame([("1,62",), (" 2,5 ",), ("1.234,5",), ("",), ("NaN",), (None,),
                                ("12,5",), ("n/a",), ("1d",), ("-143-07-2026 10:15",), ("1.62",)],
                               "t string")
    got = [r[0] for r in df.select(repair_number("t")).collect()]
    assert got[:2] == [1.62, 2.5]
    assert got[2] is None and got[3] is None
    assert math.isnan(got[4])
    assert got[5] is None
    assert got[6] == 12.5
    assert got[7] is None and got[8] is None and got[9] is None
    assert got[10] == 1.62


def test_repair_trims_white_space_of_every_kind_and_no_letters(spark):
    texts = ["\t1,5\r\n", "\v2\f", "u3", "0", "1 5", " NaN\n", "\t", "\u00a04"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    got = [r[0] for r in df.select(repair_number("t")).collect()]
    assert got[:5] == [1.5, 2.0, None, 0.0, None] and math.isnan(got[5]) and got[6:] == [None, None]


def test_drop_missing_drops_null_and_nan_in_subset_only(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), 1.0), (None, 2.0)], "a double, b double")
    assert [r.a for r in C.drop_missing(df, ["a"]).collect()] == [1.0]


def test_row_mean_is_null_when_any_part_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 6.0), (1.0, None, 3.0, 4.0)],
                               "a double, b double, c double, d double")
    assert [r[0] for r in df.select(row_mean("a", "b", "c", "d")).collect()] == [3.0, None]


def test_label_index_orders_by_frequency_then_string(spark):
    df = spark.createDataFrame([("2",), ("10",), ("7",), ("7",)], "v string")
    assert list(fit_label_indexer(df, "v").labels) == ["7", "10", "2"]
    flip = spark.createDataFrame([(1.0,), (1.0,), (0.0,)], "y double")
    assert list(fit_label_indexer(flip, "y").labels) == ["1.0", "0.0"]


def test_one_hot_drops_the_last_level(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "k int, g string")
    got = {r.k: r.g__vec for r in one_hot_block(df, "g").collect()}
    assert got == {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [0.0, 1.0], 4: [0.0, 0.0]}


def test_one_hot_of_a_single_level_fails(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a")], "k int, g string")
    with pytest.raises(ValueError):
        one_hot_block(df, "g")


def test_constant_columns(spark):
    df = spark.createDataFrame([(1, 1, None, "x"), (1, 2, None, "x"), (1, 3, None, None)],
                               "a int, b int, c int, s string")
    kept = C.constant_columns(df)
    assert kept == {"a": False, "b": True, "c": False, "s": False}
    dropped, _ = C.drop_constant_columns(df, protect=("a",))
    assert dropped.columns == ["a", "b"]


def test_drop_by_name_of_absent_column_fails(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        C.drop_by_name(df, "label")


def test_column_stddev(spark):
    df = spark.createDataFrame([(1, 5, None), (2, 5, None), (3, 5, 7)], "a int, b int, c int")
    got = {r.column: r.stddev for r in C.column_stddev(df).collect()}
    assert got["a"] == pytest.approx(1.0) and got["b"] == 0.0 and got["c"] is None


def _scores(spark, pairs):
    return spark.createDataFrame([(float(y), float(p)) for y, p in pairs], "y double, p double")


def test_hard_auc_accuracy_and_error(spark):
    df = _scores(spark, [(1, 1), (1, 1), (1, 0), (0, 0), (0, 1)])
    r = df.agg(M.auc_hard("y", "p").alias("auc"), M.accuracy("y", "p").alias("acc"),
               M.error_rate("y", "p").alias("err")).first()
    assert r.auc == pytest.approx(7 / 12) and r.acc == pytest.approx(0.6)
    assert r.err == pytest.approx(0.4)


def test_hard_auc_is_null_for_one_class(spark):
    df = _scores(spark, [(1, 1), (1, 0)])
    assert df.agg(M.auc_hard("y", "p")).first()[0] is None


def test_regression_metrics_on_doubled_predictions(spark):
    df = _scores(spark, [(1, 2), (2, 4), (3, 6)])
    r = df.agg(M.rmse("y", "p").alias("rmse"), M.r2("y", "p").alias("r2"),
               M.squared_correlation("y", "p").alias("sc")).first()
    assert r.rmse == pytest.approx(2.160247, abs=1e-6)
    assert r.r2 == pytest.approx(-6.0) and r.sc == pytest.approx(1.0)


def test_squared_correlation_is_null_for_constant_prediction(spark):
    df = _scores(spark, [(1, 5), (2, 5), (4, 5)])
    assert df.agg(M.squared_correlation("y", "p")).first()[0] is None


def test_r2_is_null_for_constant_label(spark):
    df = _scores(spark, [(3, 1), (3, 2)])
    assert df.agg(M.r2("y", "p")).first()[0] is None


def test_score_auc_matches_brute_force_pair_count(spark):
    import random
    rng = random.Random(7)
    pairs = [(rng.random() < 0.4, round(rng.gauss(0, 1), 1)) for _ in range(400)]
    pos = [s for y, s in pairs if y]
    neg = [s for y, s in pairs if not y]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    df = _scores(spark, [(1 if y else 0, s) for y, s in pairs])
    assert M.auc_scores(df, "y", "p") == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_score_auc_is_none_for_one_class(spark):
    assert M.auc_scores(_scores(spark, [(1, 0.2), (1, 0.3)]), "y", "p") is None


def test_a_filter_of_missing_numbers_reads_each_text_once(spark):
    df = spark.createDataFrame([("1,5",), ("NaN",), (None,), ("x",), ("Infinity",)], "t string").select(repair_number("t").alias("t"))
    kept = C.drop_missing(df, ["t"])
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2  # once in the filter, once for the result
    assert sorted(r.t for r in kept.collect()) == [1.5, float("inf")]
