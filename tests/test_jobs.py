"""Laws of jobs whose results SQL cannot state in full, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import duck
from fitloom.plans import experiments as X
from fitloom.plans import jobs as J
from fitloom.plans.datasets import TASKS
from fitloom.sources.reports import append_run
from fitloom.sources.schemas import read_table


def _report(df) -> dict:
    rows = df.collect()
    found = {(r.model, r.split, r.metric): r.value for r in rows}
    assert len(found) == len(rows)
    return found


def test_roles_of_columns(spark, medium):
    roles = {r.column: r.role for r in J.select_by_type(spark, medium).collect()}
    assert roles["user"] == roles["gender"] == "categorical"
    assert roles["z4"] == roles["age"] == "numeric"
    assert {"reading_id", "class"}.isdisjoint(c for c, r in roles.items() if r in ("numeric", "categorical"))


def test_preview_shows_rows_of_the_table(spark, medium):
    shown = J.preview(spark, medium)
    assert shown.count() == 5
    assert shown.exceptAll(read_table(spark, medium, "wearable_readings")).count() == 0


def test_mass_files_must_hold_the_same_columns(spark, medium, tmp_path):
    train, test = (read_table(spark, medium, t) for t in ("mass_train", "mass_test"))
    changes = {"renamed": test.withColumnRenamed("f3", "g3"), "missing": test.drop("f3"),
               "retyped": test.withColumn("f3", F.col("f3").cast("float"))}
    for name, changed in changes.items():
        folder = str(tmp_path / name)
        train.write.parquet(f"{folder}/mass_train.parquet")
        changed.write.parquet(f"{folder}/mass_test.parquet")
        for job in (J.split_predefined, J.mass_supplied_split_experiment):
            with pytest.raises(ValueError, match="f3"):
                job(spark, folder)


def test_forest_does_not_depend_on_shuffle_partitions(spark, medium):
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("2", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            _, data, fitted = X.fit_indexed(spark, TASKS["wearable"], read_table(spark, medium, "wearable_readings"), ("random_forest",))
            assert data.rdd.getNumPartitions() > 2
            found.append(fitted["random_forest"].model.toDebugString.split("\n", 1)[1])
            data.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_predictions_cover_unlabelled_readings(spark, medium, tmp_path):
    raw = read_table(spark, medium, "wearable_readings")
    hidden = F.when(F.col("reading_id") % 7 != 0, F.col("class"))
    raw.withColumn("class", hidden).write.parquet(str(tmp_path / "wearable_readings.parquet"))
    got = J.predict(spark, str(tmp_path))
    assert got.count() == TASKS["wearable"].usable_raw(raw).count()
    assert got.where("class is null").count() > 0
    assert got.where("predicted_class is null").count() == 0


def test_perceptron_predicts_every_usable_cell(spark, medium):
    got = J.mlp(spark, medium)
    assert got.count() == TASKS["terrain"].usable(read_table(spark, medium, "terrain_cells")).count()
    hit, most = got.agg(F.avg((F.col("label") == F.col("prediction")).cast("int")), F.mode("label")).first()
    assert hit >= got.where(F.col("label") == most).count() / got.count() - 0.02


def test_confusion_adds_up_to_the_experiment(spark, medium):
    rows = J.terrain_confusion(spark, medium).toPandas()
    report = _report(J.terrain_multiclass_experiment(spark, medium))
    by_type = rows.groupby(["cover_type", "model"]).rows.sum().unstack()
    assert (by_type.random_forest == by_type.mlp).all()
    for model, own in rows.groupby("model"):
        share = own.rows[own.cover_type == own.predicted_cover_type].sum() / own.rows.sum()
        assert share == pytest.approx(report[model, "test", "accuracy"])


def test_importances_add_up_and_skip_constant_columns(spark, medium):
    found = {r.column: r.importance for r in J.terrain_feature_importance(spark, medium).collect()}
    assert list(found) == [f"_c{i}" for i in range(54)]
    assert sum(found.values()) == pytest.approx(1) and found["_c28"] == 0.0


def test_lost_rows_are_those_the_experiments_leave_out(spark, medium, odd):
    for folder in (medium, odd):
        lost = {r.dataset: r["count"] for r in J.unusable_rows(spark, folder).groupBy("dataset").count().collect()}
        for name, task in TASKS.items():
            raw = read_table(spark, folder, task.table)
            assert raw.count() - task.usable(raw).count() == lost.get(name, 0), name


def test_any_table_is_prepared_by_its_roles(spark, medium):
    rows = J.prepare_table(spark, medium).toPandas()
    widths = {d: set(map(len, own.features)) for d, own in rows.groupby("dataset")}
    masses = duck(medium).sql("SELECT count(DISTINCT mass) FROM mass_train").fetchall()[0][0]
    assert widths == {"mass_train": {27 + masses - 1}, "terrain_cells": {54}, "song_features": {90}}
    assert rows.groupby(["dataset", "row_id"]).split.nunique().max() == 1
    assert rows[rows.dataset == "song_features"].label.between(1900, 2020).all()


def test_run_names_stay_text(spark, medium, tmp_path):
    one = spark.createDataFrame([("kernel", "tree", "test", "rmse", 1.5)], X.REPORT_SCHEMA)
    append_run(one, str(tmp_path / "runs"), "007")
    back = append_run(one, str(tmp_path / "runs"), "8")
    assert sorted(r.run_id for r in back.collect()) == ["007", "8"]


def test_rescoring_needs_a_saved_model(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)model|pipeline|exist"):
        J.saved_model_rescoring(spark, str(tmp_path))


@pytest.mark.parametrize("job,models,metrics", [
    (J.mass_binary_experiment, ("logistic_regression", "linear_svm"), {"auc_hard"}),
    (J.wearable_multiclass_experiment, ("random_forest", "mlp"), {"accuracy", "error"}),
    (J.song_year_experiment, ("elastic_net", "regression_tree"), {"rmse", "r2"}),
    (J.kernel_runtime_experiment, ("elastic_net", "regression_tree"), {"rmse", "r2"}),
    (J.collider_exact_split_experiment, ("logistic_regression", "linear_svm"), {"accuracy"}),
    (J.mass_supplied_split_experiment, ("logistic_regression", "linear_svm"), {"accuracy"}),
    (J.terrain_formula_experiment, ("random_forest", "mlp"), {"accuracy"}),
    (J.wearable_formula_experiment, ("random_forest", "mlp"), {"accuracy"}),
    (J.song_formula_regression, ("least_squares", "regression_tree"), {"rmse", "squared_correlation"}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_experiment_reports(spark, medium, job, models, metrics):
    found = _report(job(spark, medium))
    assert {m for m, _, _ in found} == set(models)
    for model in models:
        assert found[model, "train", "fit_seconds"] > 0
        assert metrics <= {metric for m, split, metric in found if (m, split) == (model, "test")}
        if "error" in metrics:
            assert found[model, "test", "accuracy"] + found[model, "test", "error"] == pytest.approx(1)
    for (_, _, metric), value in found.items():
        if metric in ("accuracy", "auc_hard", "squared_correlation"):
            assert 0 <= value <= 1
        if metric == "rmse":
            assert value > 0


def test_saved_models_are_listed(spark, medium):
    rows = J.model_save(spark, medium).collect()
    assert {(r.dataset, r.algorithm) for r in rows} == {
        ("wearable", "RF"), ("wearable", "MLP"), ("terrain", "RF"), ("terrain", "MLP"),
        ("kernel", "DT"), ("kernel", "LR"), ("song", "DT"), ("song", "LR")}
