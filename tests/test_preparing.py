"""Saved encoders and formula models applied to later rows; limits on category levels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import duck
from fitloom.operators.encoding import IndexerEncoding, check_levels, fit_formula
from fitloom.plans import jobs as J
from fitloom.plans.formula_models import fit_formula_model
from fitloom.sources.models import load_pipeline
from fitloom.sources.schemas import read_table


def test_too_many_levels_fail_by_name(spark):
    rows = spark.range(3_000).select("id", F.col("id").cast("string").alias("handle"), F.lit("x").alias("kind"), F.lit(1.0).alias("y"))
    check_levels(rows, ["handle", "kind"])
    for fit in (lambda: check_levels(rows, ["kind", "handle"], 2_000),
                lambda: IndexerEncoding(rows, None, ["id"], ["handle"], False, level_limit=2_000),
                lambda: fit_formula(rows.select("y", "handle"), "y", False, level_limit=2_000)):
        with pytest.raises(ValueError, match=r"'handle' has about [23],\d+ levels.*2,000"):
            fit()


def test_formula_models_predict_raw_tables(spark, medium):
    rows = J.formula_model_scoring(spark, medium).persist()
    for dataset, table in (("kernel", "kernel_runs"), ("wearable", "wearable_readings")):
        assert rows.where(F.col("dataset") == dataset).count() == read_table(spark, medium, table).count()
    assert rows.where("dataset = 'kernel' and predicted_value is null").count() == 0
    raw = read_table(spark, medium, "wearable_readings")
    missing = raw.dropna(subset=[c for c in raw.columns if c not in ("class", "recorded_at")])
    scored = rows.where("dataset = 'wearable' and predicted_class is not null")
    assert scored.count() == missing.count()
    joined = scored.distinct().join(raw.distinct(), F.col("row_id") == F.col("reading_id"))
    hit, most = joined.agg(F.avg((F.col("predicted_class") == F.col("class")).cast("int")), F.mode("class")).first()
    assert hit > joined.where(F.col("class") == most).count() / joined.count()


def test_formula_terms_settings_and_unknown_text(spark, tmp_path):
    rows = spark.createDataFrame([(i, float(i % 4), "ab"[i % 2], 3.0 * (i % 4) + (i % 2)) for i in range(60)], "k long, a double, t string, y double")
    path = fit_formula_model(rows, "k", "y ~ a + t", "least_squares", {}, str(tmp_path / "model"))
    new = spark.createDataFrame([(1, 2.0, "a"), (2, 2.0, "never seen"), (3, None, "a"), (4, 2.0, None)], "k long, a double, t string")
    got = [r.predicted for r in load_pipeline(spark, path).transform(new).orderBy("k").collect()]
    assert got[0] == pytest.approx(6.0) and got[1] is not None and got[2:] == [None, None]
    tree = fit_formula_model(rows, "k", "y ~ .", "regression_tree", {"maxDepth": 1}, str(tmp_path / "tree"))
    assert load_pipeline(spark, tree).transform(rows).select("predicted").distinct().count() == 2


def test_linear_summary_follows_from_the_coefficients(spark, medium):
    got = {(r.split, r.metric): r.value for r in J.linear_summary(spark, medium).collect()}
    run = J.X.run_indexed_experiment(spark, J.TASKS["kernel"], read_table(spark, medium, "kernel_runs"), None, models=("elastic_net",))
    model = run.models["elastic_net"].model
    line = " + ".join([f"{model.intercept!r}::DOUBLE", *[f"{c!r}::DOUBLE * {n}" for c, n in zip(model.coefficients.toArray().tolist(), J.KERNEL_SETTINGS)]])
    side = "CASE WHEN ('0x' || substr(md5('42:' || config_id), 1, 8))::BIGINT < floor(0.7 * 4294967296) THEN 'train' ELSE 'test' END"
    mean = "(run1_ms + run2_ms + run3_ms + run4_ms) / 4"
    want = duck(medium).sql(f"""SELECT {side}, sqrt(avg(({mean} - ({line})) ** 2)), 1 - avg(({mean} - ({line})) ** 2) / var_pop({mean})
                                FROM kernel_runs WHERE {mean} IS NOT NULL GROUP BY 1""").fetchall()
    for split, rmse, r2 in want:
        assert (got[split, "rmse"], got[split, "r2"]) == (pytest.approx(rmse), pytest.approx(r2))
    assert 1 <= got["train", "iterations"] <= 15 and len(got) == 5


def test_columns_at_fault_are_named(spark, odd):
    raw = {r[0]: r for r in read_table(spark, odd, "wearable_readings").collect()}
    good = {r[0] for r in J.TASKS["wearable"].usable(read_table(spark, odd, "wearable_readings")).collect()}
    rows = J.unusable_rows(spark, odd).where("dataset = 'wearable'").collect()
    assert rows and all(r.row_id not in good for r in rows)
    text = {"how_tall_in_meters", "body_mass_index", "z4"}
    for r in rows:
        missing = [c for c in raw[r.row_id].asDict() if c not in ("reading_id", "recorded_at") and raw[r.row_id][c] is None]
        assert set(missing) <= set(r.bad_columns) and set(r.bad_columns) - set(missing) <= text
        assert r.bad_columns == [c for c in raw[r.row_id].asDict() if c in r.bad_columns]
