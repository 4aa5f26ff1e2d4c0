"""Batch jobs over a folder of learning tables.

Each job takes a ``SparkSession`` and the folder holding ``<table>.parquet``
files, reads what it needs with declared schemas, and returns a DataFrame.
Jobs that must leave something behind (a report, a cleaned table, saved
pipelines) write it below the shared folder named by ``spark.checkpoint.dir``
and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions import metrics as M
from fitloom.functions.cleaning import decimal_comma, parse_double, quote, row_mean
from fitloom.operators import columns as C
from fitloom.operators import splits as S
from fitloom.operators.encoding import (fit_formula, frequency_index,
                                        one_hot_block, term_columns, term_name, vector_suffix)
from fitloom.operators.estimators import (ALGORITHM_CODES, FEATURES, LABEL, PREDICTION,
                                          PROBABILITY, RAW, build_estimator)
from fitloom.plans import experiments as X
from fitloom.plans.datasets import TASK_MODELS, TASKS
from fitloom.plans.formula_models import fit_formula_model
from fitloom.plans.preparing import Roles, prepare_rows
from fitloom.plans.validation import accuracy_on_unseen, select_model
from fitloom.sources import reports
from fitloom.sources.csv import check_header, read_csv_header, read_csv_headerless
from fitloom.sources.csv import register_table as _register
from fitloom.sources.models import load_pipeline, save_pipeline
from fitloom.sources.schemas import KERNEL_RUN_COLUMNS, KERNEL_SETTINGS, SCHEMAS, read_table, table_path
from fitloom.sources.storage import fresh_folder, stable_folder

REPAIRED = ("how_tall_in_meters", "body_mass_index", "z4")


def tables_digest(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def models_home(spark: SparkSession, tables_dir: str) -> str:
    """Shared folder holding the pipelines saved by the experiments on ``tables_dir``."""
    return stable_folder(spark, "models", tables_digest(tables_dir))


def _kernel_with_mean(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    runs = read_table(spark, tables_dir, "kernel_runs")
    return runs.withColumn(name, row_mean(*KERNEL_RUN_COLUMNS))


# --------------------------------------------------------------------------- columns


def select_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel settings: every column before the last five, after the mean run is appended."""
    df = _kernel_with_mean(spark, tables_dir, "Run")
    return C.select_by_position(df, stop=-5, keep=("config_id",))


def select_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of every column of the repaired readings: numeric, categorical or excluded."""
    repaired = TASKS["wearable"].repaired_table(read_table(spark, tables_dir, "wearable_readings"))
    return C.column_roles_frame(spark, repaired, label="class", key="reading_id")


def drop_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplied test events without their label, for scoring."""
    return C.drop_by_name(read_table(spark, tables_dir, "mass_test"), "label")


def select_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and held-out label of every reading."""
    return read_table(spark, tables_dir, "wearable_readings").select("reading_id", "class")


def drop_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel runs with the mean appended and the four run columns (16..19) dropped."""
    df = _kernel_with_mean(spark, tables_dir, "average")
    return C.drop_by_position(df, 16, 19)


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose repaired z4 is a usable number: (reading_id, z4)."""
    raw = read_table(spark, tables_dir, "wearable_readings")
    df = TASKS["wearable"].repaired_table(raw).select("reading_id", "z4")
    return C.drop_missing(df, ["z4"])


def drop_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which land-cell columns carry information: (column, kept)."""
    cells = read_table(spark, tables_dir, "terrain_cells")
    kept = C.constant_columns(cells, protect=("cell_id", "_c54"))
    return spark.createDataFrame(list(kept.items()), "column string, kept boolean")


def decimal_comma_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings' text number columns with every comma turned into a point."""
    raw = read_table(spark, tables_dir, "wearable_readings")
    return raw.select("reading_id", *[decimal_comma(c).alias(c) for c in REPAIRED])


def cast_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-repaired text columns read as doubles, null when not a number."""
    fixed = decimal_comma_job(spark, tables_dir)
    return fixed.select("reading_id", *[parse_double(c).alias(c) for c in REPAIRED])


def row_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each configuration's four runs: (config_id, run_mean)."""
    return _kernel_with_mean(spark, tables_dir, "run_mean").select("config_id", "run_mean")


def column_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of every land-cell column in one pass."""
    return C.column_stddev(read_table(spark, tables_dir, "terrain_cells"), exclude=("cell_id",))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each learning table, copies included."""
    return C.row_counts({t: read_table(spark, tables_dir, t) for t in SCHEMAS})


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five readings, whichever the scan meets first."""
    return C.preview(read_table(spark, tables_dir, "wearable_readings"), 5)


def register_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel runs registered as ``training_kernel`` and read back by that name."""
    return _register(read_table(spark, tables_dir, "kernel_runs"), "training_kernel")


def wearable_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the readings, drop rows without a usable z4, write and return the table."""
    raw = read_table(spark, tables_dir, "wearable_readings")
    cleaned = C.drop_missing(TASKS["wearable"].repaired_table(raw), ["z4"])
    path = fresh_folder(spark, "tables", "wearable_clean")
    cleaned.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- encoding


def _wearable_usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TASKS["wearable"].usable(read_table(spark, tables_dir, "wearable_readings"))


def feature_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of the readings' feature vector: numbers plus one slot less than levels per category."""
    task = TASKS["wearable"]
    width = F.lit(len(task.numeric))
    for c in task.categorical:
        width = width + F.greatest(F.countDistinct(c) - 1, F.lit(0))
    return _wearable_usable(spark, tables_dir).agg(width.cast("int").alias("width"))


def index_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity classes with their frequency index: (class, label_index, rows)."""
    readings = read_table(spark, tables_dir, "wearable_readings")
    return frequency_index(readings, "class", "label_index").withColumnRenamed("value", "class")


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency index of every user and gender value: (column, value, category_index, rows)."""
    readings = read_table(spark, tables_dir, "wearable_readings")
    return X.union_all([frequency_index(readings, c, "category_index")
                        .select(F.lit(c).alias("column"), "value", "category_index", "rows")
                        for c in TASKS["wearable"].categorical])


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender as indicators with the least frequent level dropped."""
    readings = read_table(spark, tables_dir, "wearable_readings").select("reading_id", "gender")
    return one_hot_block(readings, "gender").select(
        "reading_id", "gender", F.col(vector_suffix("gender")).alias("gender_vec"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen kernel settings as one vector per row."""
    runs = read_table(spark, tables_dir, "kernel_runs")
    vec = VectorAssembler(inputCols=list(KERNEL_SETTINGS), outputCol=FEATURES,
                          handleInvalid="error").transform(runs)
    return vec.select("config_id", vector_to_array(FEATURES).alias("features"))


def formula_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'class ~ .' over the raw readings: indexed class and one vector of terms."""
    raw = read_table(spark, tables_dir, "wearable_readings").drop("recorded_at")
    terms = [c for c in raw.columns if c not in ("reading_id", "class")]
    usable = raw.dropna(subset=["class", *terms]).withColumnRenamed("class", X.TARGET)
    rows = term_columns(usable, terms).transform(usable)
    model = fit_formula(rows.select(X.TARGET, *map(term_name, terms)), X.TARGET, classify=True,
                        handle_invalid="error")
    return model.transform(rows).select(
        "reading_id", F.col(LABEL).alias("label"), vector_to_array(FEATURES).alias("features"))


def encoders_path(spark: SparkSession, tables_dir: str, table: str) -> str:
    """Shared folder in which the encoders fitted on a table of ``tables_dir`` are kept."""
    return stable_folder(spark, "encoders", tables_digest(tables_dir), table)


READING_ROLES = Roles("reading_id", "class", True,
                      tuple(c for c in TASKS["wearable"].features if c not in TASKS["wearable"].categorical),
                      TASKS["wearable"].categorical)


def prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings encoded with encoders fitted on all usable rows, split 70/30 by key.

    The encoders are saved to ``encoders_path`` with the repair of text numbers, so that they
    take raw readings; ``preparing.encode_rows`` and ``decode_labels`` apply them.
    """
    task = TASKS["wearable"]
    repaired = task.repair_stage()
    rows, encoders = prepare_rows(repaired.transform(read_table(spark, tables_dir, task.table)), READING_ROLES)
    save_pipeline(PipelineModel(stages=[repaired, *encoders.stages]), encoders_path(spark, tables_dir, task.table), overwrite=True)
    return rows


# --------------------------------------------------------------------------- splits


def split_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's side of the repeatable 70/30 split by key."""
    readings = read_table(spark, tables_dir, "wearable_readings").select("reading_id")
    return S.split_fraction(readings, "reading_id", 0.7, 42)


def split_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly floor(0.8 n) song rows for training, drawn uniformly with seed 123."""
    songs = read_table(spark, tables_dir, "song_features").select("song_id")
    numbered = S.number_copies(songs, "song_id").persist()
    drawn = S.split_exact(numbered, "song_id", 0.8, 123)
    path = fresh_folder(spark, "tables", "song_split")
    drawn.select("song_id", "split").write.mode("errorifexists").parquet(path)
    numbered.unpersist()
    return spark.read.parquet(path)


def check_mass_files(spark: SparkSession, tables_dir: str) -> None:
    """Fail unless both supplied files of the mass search hold the same columns.

    The files' own schemas count, not the declared one, which would hide a column that is
    missing, renamed or of another type.
    """
    S.check_same_schema(*(spark.read.parquet(table_path(tables_dir, t)) for t in ("mass_train", "mass_test")))


def split_predefined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied train and test files of the mass search, schemas checked, as one table."""
    check_mass_files(spark, tables_dir)
    both = S.split_predefined(read_table(spark, tables_dir, "mass_train"),
                              read_table(spark, tables_dir, "mass_test"))
    return both.select("event_id", "label", "split")


# --------------------------------------------------------------------------- models


def _laid_out(spark: SparkSession, tables_dir: str, task_name: str):
    """A task's encoding and all its usable rows, encoded and persisted; the caller releases them."""
    task = TASKS[task_name]
    enc, encoded, usable = X.encode_indexed(task, read_table(spark, tables_dir, task.table))
    data = encoded.persist()
    data.count()
    usable.unpersist()
    return task, enc, data


def _fit_all(spark: SparkSession, tables_dir: str, task_name: str, model: str, **settings):
    """Fit ``model`` on all usable rows of a task; ``settings`` overrides the preset."""
    task, enc, data = _laid_out(spark, tables_dir, task_name)
    est = build_estimator(model, "pipeline", num_features=enc.width,
                          num_classes=max(2, len(enc.labels)), **settings)
    return task, enc, data, est.fit(data)


def _positive_index(labels: list[str], positive: str = "1.0") -> int:
    return labels.index(positive) if positive in labels else -1


def _score_mass_test(spark: SparkSession, tables_dir: str, model_name: str,
                     score_name: str) -> DataFrame:
    """Fit ``model_name`` on all usable training events and score the test file.

    ``score_name`` receives the model's score of label value 1.0: the
    probability for logistic regression, the margin for the SVM.
    """
    task, enc, data, fitted = _fit_all(spark, tables_dir, "mass", model_name)
    scored = X.scoring_pipeline(task, enc, fitted).transform(read_table(spark, tables_dir,
                                                                         "mass_test"))
    vector = PROBABILITY if score_name == "probability" else RAW
    score = vector_to_array(vector).getItem(_positive_index(enc.labels))
    cut = 0.5 if score_name == "probability" else 0.0  # at a tie the score decides, not the label's index
    prediction = (F.when(F.col("predicted").isNotNull(), (score > cut).cast("double"))).alias("prediction")
    named = score.alias(score_name)
    cols = [prediction, named] if score_name == "probability" else [named, prediction]
    path = fresh_folder(spark, "tables", f"mass_{model_name}")
    scored.select("event_id", "label", *cols).write.mode("errorifexists").parquet(path)
    data.unpersist()
    return spark.read.parquet(path)


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net logistic regression fitted on the supplied training events, scoring the test file."""
    return _score_mass_test(spark, tables_dir, "logistic_regression", "probability")


def linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM fitted on the supplied training events, with margins on the test file."""
    return _score_mass_test(spark, tables_dir, "linear_svm", "margin")


def _predict_terrain(spark: SparkSession, tables_dir: str, model_name: str) -> DataFrame:
    task, enc, data, fitted = _fit_all(spark, tables_dir, "terrain", model_name)
    usable = task.usable(read_table(spark, tables_dir, "terrain_cells"))
    scored = X.scoring_pipeline(task, enc, fitted).transform(usable)
    path = fresh_folder(spark, "tables", f"terrain_{model_name}")
    scored.select("cell_id", F.col("_c54").alias("label"),
                  F.col("predicted").cast("int").alias("prediction")) \
        .write.mode("errorifexists").parquet(path)
    data.unpersist()
    return spark.read.parquet(path)


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-tree forest for cover type, fitted on and predicting every usable cell."""
    return _predict_terrain(spark, tables_dir, "random_forest")


def mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perceptron with two hidden layers of 100 for cover type, on every usable cell."""
    return _predict_terrain(spark, tables_dir, "mlp")


def _coefficients(spark: SparkSession, model, names: list[str]) -> DataFrame:
    rows = [("intercept", float(model.intercept))]
    rows += [(n, float(v)) for n, v in zip(names, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _kernel_elastic_net(spark: SparkSession, tables_dir: str):
    """Elastic net of mean kernel run time with a penalty of 0.3 on standardized features and target.

    Spark divides the given penalty by the target's standard deviation; it is multiplied
    here, so that the penalty applies to the standardized target. The solver runs to its minimum.
    """
    task = TASKS["kernel"]
    spread = task.usable(read_table(spark, tables_dir, task.table)).agg(
        F.stddev_pop(task.label)).first()[0]
    return _fit_all(spark, tables_dir, "kernel", "elastic_net",
                    regParam=0.3 * (spread or 1.0), maxIter=200, tol=1e-10)


def elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net coefficients for mean kernel run time, on the original scale."""
    task, enc, data, fitted = _kernel_elastic_net(spark, tables_dir)
    data.unpersist()
    return _coefficients(spark, fitted, list(task.numeric))


def least_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalized least-squares coefficients for mean kernel run time."""
    task, enc, data, fitted = _fit_all(spark, tables_dir, "kernel", "least_squares")
    data.unpersist()
    return _coefficients(spark, fitted, list(task.numeric))


def gaussian_glm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian identity-link GLM coefficients for song year.

    The fit needs more usable rows than terms (intercept included) and linearly
    independent features; otherwise the job fails instead of returning an arbitrary
    solution. The rank is that of the features' correlation matrix.
    """
    task, _, data = _laid_out(spark, tables_dir, "song")
    rows, terms = data.count(), len(task.numeric) + 1
    if rows <= terms:
        raise ValueError(f"{rows} usable rows cannot determine {terms} terms")
    related = Correlation.corr(data, FEATURES).first()[0].toArray()
    if not np.isfinite(related).all() or np.linalg.matrix_rank(related, tol=1e-8, hermitian=True) < terms - 1:
        raise ValueError("the features are linearly dependent, so their coefficients are not determined")
    fitted = build_estimator("gaussian_glm", "pipeline").fit(data)
    data.unpersist()
    return _coefficients(spark, fitted, list(task.numeric))


def regression_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-5 regression tree on mean kernel run time, predicting every usable row."""
    task, enc, data, fitted = _fit_all(spark, tables_dir, "kernel", "regression_tree")
    out = fitted.transform(data).select("config_id", F.col(LABEL).alias("target"),
                                        F.col(PREDICTION).alias("prediction"))
    path = fresh_folder(spark, "tables", "kernel_tree")
    out.write.mode("errorifexists").parquet(path)
    data.unpersist()
    return spark.read.parquet(path)


def linear_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual of every usable kernel row under the elastic net's coefficients."""
    task, enc, data, fitted = _kernel_elastic_net(spark, tables_dir)
    data.unpersist()
    usable = task.usable(read_table(spark, tables_dir, "kernel_runs"))
    pred = F.lit(float(fitted.intercept))
    for name, coef in zip(task.numeric, fitted.coefficients.toArray()):
        pred = pred + F.lit(float(coef)) * F.col(quote(name)).cast("double")
    return (usable.select("config_id", F.col(task.label).alias("target"), pred.alias("prediction"))
            .withColumn("residual", F.col("target") - F.col("prediction")))


def objective_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The elastic net's objective after each iteration: (iteration, objective)."""
    task, enc, data, fitted = _kernel_elastic_net(spark, tables_dir)
    history = list(fitted.summary.objectiveHistory)
    data.unpersist()
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)],
                                 "iteration int, objective double")


def linear_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic net on the 70% split: iterations, and RMSE and R-squared per split."""
    task = TASKS["kernel"]
    run = X.run_indexed_experiment(spark, task, read_table(spark, tables_dir, task.table),
                                   fresh_folder(spark, "reports", "linear_summary"),
                                   models=("elastic_net",))
    return run.report.where(F.col("metric") != "fit_seconds").select("split", "metric", "value")


# --------------------------------------------------------------------------- experiments


def _indexed(spark: SparkSession, tables_dir: str, dataset: str, save: bool) -> DataFrame:
    task = TASKS[dataset]
    raw = read_table(spark, tables_dir, task.table)
    run = X.run_indexed_experiment(
        spark, task, raw, fresh_folder(spark, "reports", dataset),
        models_root=models_home(spark, tables_dir) if save else None, overwrite=True)
    return run.report


def collider_binary_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression against a linear SVM on collision events, by hard-prediction AUC."""
    return _indexed(spark, tables_dir, "collider", save=False)


def mass_binary_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same comparison on the supplied training file of the mass search."""
    return _indexed(spark, tables_dir, "mass", save=False)


def terrain_multiclass_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest against perceptron for cover type, by test accuracy and error."""
    return _indexed(spark, tables_dir, "terrain", save=False)


def wearable_multiclass_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest against perceptron on repaired readings; both pipelines are saved."""
    return _indexed(spark, tables_dir, "wearable", save=True)


def kernel_runtime_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree against elastic net for mean kernel run time; both pipelines are saved."""
    return _indexed(spark, tables_dir, "kernel", save=True)


def song_year_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic net against a tree for release year; both pipelines are saved."""
    return _indexed(spark, tables_dir, "song", save=True)


def _formula_usable(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The table without a row that is null or NaN anywhere (target and terms)."""
    df = read_table(spark, tables_dir, table)
    return C.drop_missing(df, df.columns)


def collider_exact_split_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression against SVM on an exact 80/20 draw, by decoded test accuracy."""
    usable = _formula_usable(spark, tables_dir, "collider_events")
    spec = X.FormulaSpec("collider", "event_id", "_c0", True,
                         ("logistic_regression", "linear_svm"), ("accuracy",))
    return X.run_formula_experiment(spark, spec, usable,
                                    fresh_folder(spark, "reports", "collider_exact")).report


def mass_supplied_split_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the supplied training file, score the supplied test file by accuracy."""
    train_raw = read_table(spark, tables_dir, "mass_train")
    test_raw = read_table(spark, tables_dir, "mass_test")
    check_mass_files(spark, tables_dir)
    cols = train_raw.columns
    spec = X.FormulaSpec("mass", "event_id", "label", True,
                         ("logistic_regression", "linear_svm"), ("accuracy",))
    return X.run_formula_experiment(
        spark, spec, C.drop_missing(train_raw, cols),
        fresh_folder(spark, "reports", "mass_supplied"),
        test=C.drop_missing(test_raw, cols)).report


def terrain_formula_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constant columns dropped, then forest against perceptron on an exact 80/20 draw."""
    cells = read_table(spark, tables_dir, "terrain_cells")
    kept, _ = C.drop_constant_columns(cells, protect=("cell_id", "_c54"))
    usable = C.drop_missing(kept, kept.columns)
    spec = X.FormulaSpec("terrain", "cell_id", "_c54", True, ("random_forest", "mlp"),
                         ("accuracy",), splits=("train", "test"))
    return X.run_formula_experiment(spark, spec, usable,
                                    fresh_folder(spark, "reports", "terrain_formula")).report


def wearable_formula_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings, constant columns dropped, forest against perceptron on an exact draw."""
    kept = reading_terms(spark, tables_dir)
    usable = C.drop_missing(kept, kept.columns)
    spec = X.FormulaSpec("wearable", "reading_id", "class", True, ("random_forest", "mlp"),
                         ("accuracy",), splits=("train", "test"))
    return X.run_formula_experiment(spark, spec, usable,
                                    fresh_folder(spark, "reports", "wearable_formula")).report


def kernel_formula_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean run time from the settings: least squares against a tree on an exact draw."""
    df = C.drop_by_position(_kernel_with_mean(spark, tables_dir, "average"), 16, 19)
    usable = C.drop_missing(df, df.columns)
    spec = X.FormulaSpec("kernel", "config_id", "average", False,
                         ("least_squares", "regression_tree"), ("rmse", "squared_correlation"))
    return X.run_formula_experiment(spark, spec, usable,
                                    fresh_folder(spark, "reports", "kernel_formula")).report


def song_formula_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year from audio summaries: least squares against a tree on an exact draw."""
    songs = read_table(spark, tables_dir, "song_features")
    usable = C.drop_missing(songs, songs.columns)
    spec = X.FormulaSpec("song", "song_id", "_c0", False,
                         ("least_squares", "regression_tree"), ("rmse", "squared_correlation"))
    return X.run_formula_experiment(spark, spec, usable,
                                    fresh_folder(spark, "reports", "song_formula")).report


SUITE = ("collider", "mass", "terrain", "wearable", "kernel", "song")


def run_suite(spark: SparkSession, tables: dict[str, DataFrame], output_path: str,
              models_root: str | None = None) -> DataFrame:
    """Run the six indexed experiments on the given tables and write one combined report.

    Each table is read once. The reports, a few rows each, are kept in memory until
    all experiments have ended, so a failure leaves nothing behind.
    """
    parts = [X.run_indexed_experiment(spark, TASKS[dataset], tables[TASKS[dataset].table], None,
                                      models_root=models_root, overwrite=True).report
             for dataset in SUITE]
    return X.write_report(X.union_all(parts), output_path)


def run_benchmark_suite(spark: SparkSession, tables: dict[str, str], output_path: str,
                        models_root: str | None = None) -> DataFrame:
    """The suite over Parquet tables; ``tables`` maps each table name to its path."""
    frames = {t: spark.read.schema(SCHEMAS[t]).parquet(tables[t]) for t in (TASKS[d].table for d in SUITE)}
    return run_suite(spark, frames, output_path, models_root)


def run_file_suite(spark: SparkSession, files: dict[str, str], output_path: str,
                   models_root: str | None = None) -> DataFrame:
    """The suite over delimited text files; ``files`` maps each table name to a file or folder.

    Events, land cells and songs come without a header, the others with one, which must
    name the table's columns; readings are separated by semicolons. A missing file or a
    wrong header fails the job before any experiment runs.
    """
    frames = {}
    for dataset in SUITE:
        table = TASKS[dataset].table
        schema = SCHEMAS[table]
        if dataset in ("collider", "terrain", "song"):
            frames[table] = read_csv_headerless(spark, files[table], schema, schema.fieldNames())
        else:
            sep = ";" if dataset == "wearable" else ","
            check_header(spark, files[table], schema, sep)
            frames[table] = read_csv_header(spark, files[table], schema, sep)
    return run_suite(spark, frames, output_path, models_root)


def benchmark_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six main experiments in one job, as one report."""
    tables = {t: table_path(tables_dir, t) for t in SCHEMAS}
    return run_benchmark_suite(spark, tables, fresh_folder(spark, "reports", "suite"))


def binary_score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact score AUC of the binary experiments' models, per dataset, model and split.

    The models and split are those of the collision and mass experiments; the
    score is the model's continuous output for indexed class 1.0 (probability
    for logistic regression, margin for the SVM), so this is the ranking
    quality that the hard-prediction AUC hides.
    """
    rows = []
    for dataset in ("collider", "mass"):
        task = TASKS[dataset]
        raw = read_table(spark, tables_dir, task.table)
        enc, data, fitted = X.fit_indexed(spark, task, raw, TASK_MODELS[dataset])
        try:
            for name, fm in fitted.items():
                vector = PROBABILITY if name == "logistic_regression" else RAW
                pred = fm.model.transform(data).withColumn(
                    "_score", vector_to_array(vector).getItem(1))
                for split in ("train", "test"):
                    auc = M.auc_scores(pred.where(F.col("split") == split), LABEL, "_score")
                    rows.append((dataset, name, split, "auc", auc))
        finally:
            data.unpersist()
    return spark.createDataFrame(rows, X.REPORT_SCHEMA)


def wearable_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of each activity class in each side of the 70/30 readings split.

    Read beside the experiment's accuracy: a classifier is only useful above
    the largest class share of the split it is scored on.
    """
    task = TASKS["wearable"]
    usable = task.usable(read_table(spark, tables_dir, task.table)).select(task.key, task.label)
    counts = (S.split_fraction(usable, task.key, 0.7, 42)
              .groupBy("split", F.col(task.label).alias("class"))
              .agg(F.count(F.lit(1)).alias("rows")))
    totals = counts.groupBy("split").agg(F.sum("rows").alias("_total"))
    return (counts.join(totals, "split")
            .select("split", "class", "rows", (F.col("rows") / F.col("_total")).alias("share")))


# --------------------------------------------------------------------------- tables of any kind


TABLE_ROLES = {
    "mass_train": Roles("event_id", "label", True, tuple(f"f{i}" for i in range(27)), ("mass",)),
    "terrain_cells": Roles("cell_id", "_c54", True, tuple(f"_c{i}" for i in range(54))),
    "song_features": Roles("song_id", "_c0", False, tuple(f"_c{i}" for i in range(1, 91))),
}


def prepare_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mass events, land cells and songs, each encoded by its column roles and split 70/30.

    The encoders of each table are saved to ``encoders_path``.
    """
    parts = []
    for table, own in TABLE_ROLES.items():
        rows, encoders = prepare_rows(read_table(spark, tables_dir, table), own)
        save_pipeline(encoders, encoders_path(spark, tables_dir, table), overwrite=True)
        parts.append(rows.select(F.lit(table).alias("dataset"), F.col(own.key).alias("row_id"), "label", "features", "split"))
    return X.union_all(parts)


def unusable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the six main experiments leave out, with the columns at fault: (dataset, row_id, bad_columns)."""
    parts = []
    for dataset in SUITE:
        task = TASKS[dataset]
        raw = read_table(spark, tables_dir, task.table)
        wanted = {*task.numeric, *task.categorical, *(task.runs or (task.label,))}
        table = task.repaired_table(raw)
        types = dict(table.dtypes)
        bad = [F.when(F.col(quote(c)).isNull() | (F.isnan(quote(c)) if types[c] == "double" else F.lit(False)), F.lit(c))
               for c in raw.columns if c in wanted]
        parts.append(table.select(F.lit(dataset).alias("dataset"), F.col(task.key).alias("row_id"),
                                  F.array_compact(F.array(*bad)).alias("bad_columns"))
                     .where(F.size("bad_columns") > 0))
    path = fresh_folder(spark, "tables", "unusable_rows")
    X.union_all(parts).write.parquet(path)
    return spark.read.parquet(path)


def terrain_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test cells by true and predicted cover type: (model, cover_type, predicted_cover_type, rows)."""
    task = TASKS["terrain"]
    enc, data, fitted = X.fit_indexed(spark, task, read_table(spark, tables_dir, task.table), TASK_MODELS["terrain"])
    labels = F.array(*[F.lit(int(v)) for v in enc.labels])
    named = lambda c: F.element_at(labels, F.col(c).cast("int") + 1)
    parts = [fm.model.transform(data.where("split = 'test'"))
             .groupBy(F.lit(name).alias("model"), named(LABEL).alias("cover_type"), named(PREDICTION).alias("predicted_cover_type"))
             .agg(F.count(F.lit(1)).alias("rows")) for name, fm in fitted.items()]
    path = fresh_folder(spark, "tables", "terrain_confusion")
    X.union_all(parts).write.parquet(path)
    data.unpersist()
    return spark.read.parquet(path)


def terrain_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the cover-type forest relies on each attribute: (column, importance)."""
    task, _, data, forest = _fit_all(spark, tables_dir, "terrain", "random_forest")
    data.unpersist()
    return spark.createDataFrame([(c, float(v)) for c, v in zip(task.numeric, forest.featureImportances.toArray())],
                                 "column string, importance double")


TERRAIN_CANDIDATES = (("random_forest", "10"), ("random_forest", "20"), ("random_forest", "50"),
                      ("mlp", "100,100"), ("mlp", "50"))


def terrain_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest size and perceptron layers for cover type by cross-validation; the winner is refitted and saved."""
    task = TASKS["terrain"]
    return select_model(task, read_table(spark, tables_dir, task.table), TERRAIN_CANDIDATES,
                        fresh_folder(spark, "models", "terrain_selected"))


def wearable_unseen_wearers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the activity forest on each wearer when it has seen none of their readings."""
    task = TASKS["wearable"]
    return accuracy_on_unseen(task, read_table(spark, tables_dir, task.table), "user")


# --------------------------------------------------------------------------- formula models


def reading_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings with the columns of 'class ~ .': no time of recording and no constant column."""
    raw = read_table(spark, tables_dir, "wearable_readings").drop("recorded_at")
    return C.drop_constant_columns(raw, protect=("reading_id", "class"))[0]


def formula_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of run time and a forest of activities, each saved, loaded and applied to its raw table.

    Returns (dataset, row_id, predicted_value, predicted_class) for every row of both tables.
    """
    runs = C.drop_by_position(_kernel_with_mean(spark, tables_dir, "average"), 16, 19)
    kernel = fit_formula_model(runs, "config_id", "average ~ .", "least_squares", {}, fresh_folder(spark, "models", "kernel_formula"))
    forest = fit_formula_model(reading_terms(spark, tables_dir), "reading_id", "class ~ .", "random_forest",
                               {"numTrees": 20, "maxDepth": 8, "maxBins": 32}, fresh_folder(spark, "models", "wearable_formula"))
    value = load_pipeline(spark, kernel).transform(read_table(spark, tables_dir, "kernel_runs")).select(
        F.lit("kernel").alias("dataset"), F.col("config_id").alias("row_id"),
        F.col("predicted").alias("predicted_value"), F.lit(None).cast("string").alias("predicted_class"))
    activity = load_pipeline(spark, forest).transform(read_table(spark, tables_dir, "wearable_readings")).select(
        F.lit("wearable").alias("dataset"), F.col("reading_id").alias("row_id"),
        F.lit(None).cast("double").alias("predicted_value"), F.col("predicted").alias("predicted_class"))
    return value.unionByName(activity)


# --------------------------------------------------------------------------- saved models


def save_forest(spark: SparkSession, tables_dir: str) -> str:
    """Fit the wearable forest on its train split, save its pipeline and return the folder."""
    task = TASKS["wearable"]
    home = models_home(spark, tables_dir)
    X.run_indexed_experiment(spark, task, read_table(spark, tables_dir, task.table), None,
                             models=("random_forest",), models_root=home, overwrite=True)
    return saved_forest_path(spark, tables_dir)


def saved_forest_path(spark: SparkSession, tables_dir: str) -> str:
    """Folder in which the experiments on these tables save the wearable forest."""
    return f"{models_home(spark, tables_dir)}/Models/wearable_{ALGORITHM_CODES['random_forest']}"


def saved_model_rescoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved wearable forest and score every raw reading; fails if none was saved."""
    pipeline = load_pipeline(spark, saved_forest_path(spark, tables_dir))
    raw = read_table(spark, tables_dir, "wearable_readings")
    return pipeline.transform(raw).select("reading_id", F.col("predicted").alias("predicted_class"))


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings scored by the wearable forest fitted on its train split."""
    task = TASKS["wearable"]
    raw = read_table(spark, tables_dir, task.table)
    enc, data, fitted = X.fit_indexed(spark, task, raw, ("random_forest",))
    pipeline = fitted["random_forest"].pipeline
    scored = pipeline.transform(task.usable_raw(raw))
    path = fresh_folder(spark, "tables", "wearable_predictions")
    scored.select("reading_id", "class", F.col("predicted").alias("predicted_class")) \
        .write.mode("errorifexists").parquet(path)
    data.unpersist()
    return spark.read.parquet(path)


def verify_reload(spark: SparkSession, pipeline, path: str, rows: DataFrame, key: str) -> None:
    """Fail unless the pipeline saved at ``path`` predicts exactly like ``pipeline``."""
    digest = F.sum(F.xxhash64(key, "predicted").cast("decimal(38,0)"))
    a, b = (p.transform(rows).agg(F.count(F.lit(1)), digest).first() for p in (pipeline, load_pipeline(spark, path)))
    if a != b:
        raise AssertionError(f"reloaded pipeline at {path} predicts differently")


def save_models(spark: SparkSession, tables_dir: str, models_root: str,
                overwrite: bool = False) -> DataFrame:
    """Fit and save the wearable, terrain, kernel and song pipelines; verify each reload."""
    rows = []
    for dataset in ("wearable", "terrain", "kernel", "song"):
        task = TASKS[dataset]
        raw = read_table(spark, tables_dir, task.table)
        run = X.run_indexed_experiment(spark, task, raw,
                                       fresh_folder(spark, "reports", f"save_{dataset}"),
                                       models_root=models_root, overwrite=overwrite)
        for name, rel in run.saved.items():
            verify_reload(spark, run.models[name].pipeline, f"{models_root.rstrip('/')}/{rel}",
                          raw, task.key)
            rows.append((dataset, ALGORITHM_CODES[name], rel))
    return spark.createDataFrame(rows, "dataset string, algorithm string, path string")


def model_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight saved pipelines listed as (dataset, algorithm, path)."""
    return save_models(spark, tables_dir, fresh_folder(spark, "models"))


def metrics_report(spark: SparkSession, tables_dir: str, run_id: str = "kernel-runtime") -> DataFrame:
    """The kernel experiment's scores appended to the report folder under ``run_id``."""
    folder = stable_folder(spark, "runs", tables_digest(tables_dir))
    report = kernel_runtime_experiment(spark, tables_dir)
    table = reports.append_run(report, folder, run_id)
    return table.where(F.col("run_id") == run_id)
