"""Laws of the fitted models and of saved pipelines, on the sf0.01 tables."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.functions import metrics as M
from fitloom.plans import experiments as X
from fitloom.plans import jobs as J
from fitloom.plans.datasets import TASKS
from fitloom.sources.models import load_pipeline, save_pipeline
from fitloom.sources.schemas import read_table


def test_least_squares_residuals_are_centered_and_uncorrelated(spark, medium):
    coefs = {r.term: r.coefficient for r in J.least_squares(spark, medium).collect()}
    task = TASKS["kernel"]
    usable = task.usable(read_table(spark, medium, "kernel_runs"))
    pred = F.lit(coefs["intercept"])
    for c in task.numeric:
        pred = pred + F.lit(coefs[c]) * F.col(c)
    res = usable.withColumn("r", F.col("run_mean") - pred)
    scale = usable.agg(F.stddev_pop("run_mean")).first()[0]
    assert abs(res.agg(F.avg("r")).first()[0]) < 1e-6 * scale
    for c in task.numeric:
        cov = res.agg(F.covar_pop("r", c)).first()[0]
        sd = res.agg(F.stddev_pop(c)).first()[0]
        assert abs(cov) <= 1e-6 * scale * max(sd, 1.0)


def test_gaussian_glm_equals_least_squares(spark, medium):
    glm = {r.term: r.coefficient for r in J.gaussian_glm(spark, medium).collect()}
    task = TASKS["song"]
    _, enc, data, fitted = J._fit_all(spark, medium, "song", "least_squares")
    data.unpersist()
    assert glm["intercept"] == pytest.approx(fitted.intercept, rel=1e-6, abs=1e-6)
    for name, v in zip(task.numeric, fitted.coefficients.toArray()):
        assert glm[name] == pytest.approx(v, rel=1e-5, abs=1e-6)


def _coordinate_descent(x: np.ndarray, y: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """Minimizer of |y - xb|^2 / 2n + l1 |b| + l2 b^2 / 2 for standardized x and y."""
    b = np.zeros(x.shape[1])
    for _ in range(2_000):
        for j in range(len(b)):
            if x[:, j].any():
                rho = x[:, j] @ (y - x @ b + x[:, j] * b[j]) / len(y)
                b[j] = np.sign(rho) * max(abs(rho) - l1, 0) / (x[:, j] @ x[:, j] / len(y) + l2)
    return b


def test_elastic_net_is_the_minimizer_with_exact_zeros(spark, medium):
    got = {r.term: r.coefficient for r in J.elastic_net(spark, medium).collect()}
    task = TASKS["kernel"]
    rows = task.usable(read_table(spark, medium, "kernel_runs")).toPandas()
    x, y = rows[list(task.numeric)].to_numpy(float), rows["run_mean"].to_numpy()
    sx, sy = x.std(axis=0), y.std()
    scaled = (x - x.mean(axis=0)) / np.where(sx > 0, sx, 1)
    want = _coordinate_descent(scaled, (y - y.mean()) / sy, 0.3 * 0.8, 0.3 * 0.2) * sy / np.where(sx > 0, sx, 1)
    for name, w in zip(task.numeric, want, strict=True):
        assert got[name] == pytest.approx(w, rel=1e-4, abs=1e-6)
        assert (got[name] == 0.0) == (w == 0.0)
    assert got["intercept"] == pytest.approx(y.mean() - x.mean(axis=0) @ want, rel=1e-5)


def test_linear_diagnostics_follow_the_coefficients(spark, medium):
    rows = J.linear_diagnostics(spark, medium).toPandas()
    coefs = {r.term: r.coefficient for r in J.elastic_net(spark, medium).collect()}
    runs = read_table(spark, medium, "kernel_runs").toPandas().drop_duplicates("config_id").set_index("config_id")
    want = coefs["intercept"] + sum(runs[c] * coefs[c] for c in TASKS["kernel"].numeric)
    assert np.allclose(rows.prediction, want[rows.config_id])
    assert np.allclose(rows.residual + rows.prediction, rows.target)
    assert abs(rows.residual.mean()) < 1e-4 * rows.target.std()


def test_objective_history_falls(spark, medium):
    values = [r.objective for r in J.objective_history(spark, medium).orderBy("iteration").collect()]
    assert len(values) > 1 and values[-1] == min(values)


def test_gaussian_glm_refuses_dependent_features(spark, medium, tmp_path):
    songs = read_table(spark, medium, "song_features").withColumn("_c2", F.col("_c1") * 2)
    songs.write.parquet(str(tmp_path / "song_features.parquet"))
    with pytest.raises(ValueError, match="linearly dependent"):
        J.gaussian_glm(spark, str(tmp_path))


def test_regression_tree_leaves_are_means(spark, medium):
    out = J.regression_tree(spark, medium)
    leaves = out.groupBy("prediction").agg(F.avg("target").alias("m"), F.count("*").alias("n"))
    rows = leaves.collect()
    assert len(rows) <= 32
    for r in rows:
        assert r.m == pytest.approx(r.prediction, rel=1e-9, abs=1e-9)
    stats = out.agg(M.rmse("target", "prediction").alias("e"), F.stddev_pop("target").alias("s")).first()
    assert stats.e < stats.s


def test_logistic_regression_laws(spark, medium):
    out = J.logistic_regression(spark, medium)
    bad = out.where((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)).count()
    assert bad == 0
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert M.auc_scores(out, "label", "probability") > 0.7


def test_linear_svm_laws(spark, medium):
    out = J.linear_svm(spark, medium)
    assert out.where((F.col("prediction") == 1.0) != (F.col("margin") > 0)).count() == 0
    assert out.agg(M.accuracy("label", "prediction")).first()[0] > 0.6


def test_forest_repeats_whatever_the_input_partitioning(spark, medium):
    task = TASKS["terrain"]
    raw = read_table(spark, medium, "terrain_cells")
    a = X.fit_indexed(spark, task, raw, ("random_forest",))
    b = X.fit_indexed(spark, task, raw.repartition(5), ("random_forest",))
    rows = task.usable(raw)
    pa = a[2]["random_forest"].pipeline.transform(rows).select("cell_id", "predicted")
    pb = b[2]["random_forest"].pipeline.transform(rows).select("cell_id", "predicted")
    assert pa.exceptAll(pb).count() == 0 and pb.exceptAll(pa).count() == 0
    a[1].unpersist()
    b[1].unpersist()


def test_forest_beats_the_majority_class(spark, medium):
    out = J.random_forest(spark, medium)
    acc = out.agg(M.accuracy("label", "prediction")).first()[0]
    top = out.groupBy("label").count().agg(F.max("count")).first()[0] / out.count()
    assert acc > top
    labels = {r.label for r in out.select("label").distinct().collect()}
    assert {r.prediction for r in out.select("prediction").distinct().collect()} <= labels


def test_saved_pipeline_scores_raw_rows_like_the_fitted_one(spark, medium):
    task = TASKS["wearable"]
    raw = read_table(spark, medium, task.table)
    enc, data, fitted = X.fit_indexed(spark, task, raw, ("random_forest",))
    pipeline = fitted["random_forest"].pipeline
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wearable_RF"
    save_pipeline(pipeline, path)
    with pytest.raises(Exception):
        save_pipeline(pipeline, path)
    save_pipeline(pipeline, path, overwrite=True)
    loaded = load_pipeline(spark, path)
    a = pipeline.transform(raw).select("reading_id", "predicted")
    b = loaded.transform(raw).select("reading_id", "predicted")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Rows that cannot be encoded get no prediction instead of failing the job.
    odd = raw.limit(3).withColumn("user", F.lit("someone new")).withColumn("z4", F.lit("n/a"))
    assert all(r.predicted is None for r in loaded.transform(odd).collect())
    data.unpersist()


def test_loading_a_missing_folder_fails_clearly(spark):
    with pytest.raises(FileNotFoundError):
        load_pipeline(spark, "/tmp/no-such-folder-for-a-pipeline")


def test_hash_experiment_report_laws(spark, medium):
    out = J.collider_binary_experiment(spark, medium)
    rows = {(r.model, r.split, r.metric): r.value for r in out.collect()}
    assert set(rows) == {(m, s, k) for m in ("logistic_regression", "linear_svm")
                         for s, k in (("train", "auc_hard"), ("test", "auc_hard"),
                                      ("train", "fit_seconds"))}
    assert rows[("linear_svm", "test", "auc_hard")] > 0.6
    assert all(0 <= v <= 1 for (m, s, k), v in rows.items() if k == "auc_hard")


def test_formula_regression_report_laws(spark, medium):
    out = J.kernel_formula_regression(spark, medium)
    rows = {(r.model, r.split, r.metric): r.value for r in out.collect()}
    assert rows[("regression_tree", "test", "squared_correlation")] > 0.2
    assert rows[("least_squares", "test", "rmse")] >= 0


def test_score_auc_of_binary_models(spark, medium):
    rows = {(r.dataset, r.model, r.split): r.value
            for r in J.binary_score_auc(spark, medium).collect()}
    assert len(rows) == 8
    assert all(v is None or 0 <= v <= 1 for v in rows.values())
    assert rows[("mass", "linear_svm", "test")] > 0.6
