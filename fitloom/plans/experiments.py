"""Experiment runners: clean, encode, split, fit, score and report.

Two shapes of experiment exist.

* ``run_indexed_experiment`` encodes with indexers and an assembler fitted on
  all usable rows, splits each key to train with probability 0.7 by a hash of
  the key, and scores both splits in one aggregate per model.
* ``run_formula_experiment`` draws an exact share of rows for training, fits a
  formula encoding on train only, scores test rows without their label, and
  meets the held-out labels by key.

Both write one long-format report (dataset, model, split, metric, value).
Training data is laid out deterministically (hash partitioned on the key and
sorted within partitions) and persisted while the models are fitted, so
seeded models repeat whatever the input partitioning was, and iterative
solvers do not rescan the source.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import IndexToString, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions import metrics as M
from fitloom.operators.encoding import (IndexerEncoding, feature_width, fit_formula,
                                        fit_label_indexer, term_columns, term_name)
from fitloom.operators.estimators import (ALGORITHM_CODES, FEATURES, LABEL, PREDICTION,
                                          build_estimator)
from fitloom.operators.splits import number_copies, split_exact, split_fraction
from fitloom.plans.datasets import TASK_MODELS, Task
from fitloom.sources.models import save_pipeline

REPORT_SCHEMA = "dataset string, model string, split string, metric string, value double"
DECODED = "_decoded"
OCC = "_occ"


ROWS_PER_TRAINING_PARTITION = 3_000
PARALLEL_PARTITIONS = 32
BYTES_PER_TRAINING_PARTITION = 64 << 20


def training_partitions(rows: int, width: int) -> int:
    """Partition count of the training layout, from the data alone.

    Small tables get a partition per ``ROWS_PER_TRAINING_PARTITION`` rows, up to
    ``PARALLEL_PARTITIONS``: below that a solver step's work doesn't pay for
    scheduling it. Beyond, partitions grow up to ``BYTES_PER_TRAINING_PARTITION`` and
    then in number. No session setting counts, so seeded models repeat anywhere.
    """
    by_rows = min(PARALLEL_PARTITIONS, math.ceil(rows / ROWS_PER_TRAINING_PARTITION))
    return max(1, by_rows, math.ceil(rows * width * 8 / BYTES_PER_TRAINING_PARTITION))


def training_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows numbered per key and laid out for training (see ``number_copies``)."""
    return number_copies(df, key, OCC, partitions=training_partitions(df.count(), len(df.columns)))


def metric_rows(agg: DataFrame, dataset: str, model: str, metrics: list[str]) -> DataFrame:
    """Long-format rows from an aggregate with a ``split`` column and metric columns."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    return agg.select(F.lit(dataset).alias("dataset"), F.lit(model).alias("model"),
                      "split", F.inline(pairs))


def scalar_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_report(report: DataFrame, path: str | None) -> DataFrame:
    """Write the report as Parquet (the path must not exist) and read it back.

    Without a path its few rows are kept in memory.
    """
    if path is None:
        return report.sparkSession.createDataFrame(report.collect(), REPORT_SCHEMA)
    report.coalesce(1).write.mode("errorifexists").parquet(path)
    return report.sparkSession.read.parquet(path)


@dataclass
class FittedModel:
    """A fitted model with its fit time and a pipeline that scores raw rows."""

    name: str
    model: Transformer
    seconds: float
    pipeline: PipelineModel | None = None
    extra: dict = field(default_factory=dict)


@dataclass
class ExperimentRun:
    report: DataFrame
    models: dict[str, FittedModel]
    saved: dict[str, str] = field(default_factory=dict)


# --------------------------------------------------------------------------- indexed


def fit_encoding(task: Task, usable: DataFrame, categorical: tuple[str, ...]) -> IndexerEncoding:
    """Fit the label and feature encoders of a task, with the given ones of its categories."""
    return IndexerEncoding(usable, task.label if task.classify else None,
                           [c for c in task.features if c not in task.categorical],
                           list(categorical), task.classify)


def encode_indexed(task: Task, raw: DataFrame) -> tuple[IndexerEncoding, DataFrame, DataFrame]:
    """Fit the indexer encoding on all usable rows and encode them for training.

    The usable rows are persisted, so that the table is read once; they are returned
    last, for the caller to release. The encoded rows (lazy) are numbered per key and
    laid out for training.
    """
    usable = task.usable(raw).persist(StorageLevel.MEMORY_AND_DISK)
    enc = fit_encoding(task, usable, task.categorical)
    encoded = enc.transform(training_rows(usable, task.key))
    if not task.classify:
        encoded = encoded.withColumn(LABEL, F.col(task.label).cast("double"))
    return enc, encoded, usable


def scoring_pipeline(task: Task, enc: IndexerEncoding, model: Transformer) -> PipelineModel:
    """Raw rows in, ``predicted`` out: repair, encoding, model and decoding in one model.

    Rows that cannot be encoded get a null ``predicted`` instead of failing.
    """
    stages: list[Transformer] = []
    repair = task.repair_stage()
    if repair is not None:
        stages.append(repair)
    stages += enc.stages
    stages.append(model)
    if task.classify:
        stages.append(IndexToString(inputCol=PREDICTION, outputCol=DECODED, labels=enc.labels))
        value = DECODED
    else:
        value = PREDICTION
    stages.append(SQLTransformer(
        statement=f"SELECT *, CASE WHEN _usable THEN {value} END AS predicted FROM __THIS__"))
    return PipelineModel(stages=stages)


def fit_timed(estimator, data: DataFrame):
    start = time.perf_counter()
    model = estimator.fit(data)
    return model, time.perf_counter() - start


def _indexed_metrics(task: Task, model_name: str, pred: DataFrame) -> DataFrame:
    if task.task == "binary":
        agg = pred.groupBy("split").agg(M.auc_hard(LABEL, PREDICTION).alias("auc_hard"))
        return metric_rows(agg, task.dataset, model_name, ["auc_hard"])
    if task.task == "multiclass":
        agg = (pred.where(F.col("split") == "test").groupBy("split")
               .agg(M.accuracy(LABEL, PREDICTION).alias("accuracy"),
                    M.error_rate(LABEL, PREDICTION).alias("error")))
        return metric_rows(agg, task.dataset, model_name, ["accuracy", "error"])
    agg = pred.groupBy("split").agg(M.rmse(LABEL, PREDICTION).alias("rmse"),
                                    M.r2(LABEL, PREDICTION).alias("r2"))
    return metric_rows(agg, task.dataset, model_name, ["rmse", "r2"])


def lay_out_indexed(task: Task, raw: DataFrame, fraction: float = 0.7,
                    seed: int = 42) -> tuple[IndexerEncoding, DataFrame]:
    """A task's encoding and its encoded rows with ``split``, persisted for the caller to release."""
    enc, encoded, usable = encode_indexed(task, raw)
    data = split_fraction(encoded.select(task.key, OCC, LABEL, FEATURES), task.key, fraction, seed)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    data.count()  # materialize the laid out rows, then release the usable ones
    usable.unpersist()
    return enc, data


def fit_indexed(spark: SparkSession, task: Task, raw: DataFrame, models: tuple[str, ...],
                fraction: float = 0.7, seed: int = 42, settings: dict[str, dict] | None = None):
    """Encode, split by key hash, lay out, persist and fit each model on train.

    ``settings`` overrides the preset of single models, e.g. ``{"random_forest":
    {"numTrees": 50}}``. Returns (encoding, persisted data with ``split``, fitted models). The caller
    unpersists the data once its results are materialized.
    """
    enc, data = lay_out_indexed(task, raw, fraction, seed)
    train = data.where(F.col("split") == "train")
    fitted: dict[str, FittedModel] = {}
    for name in models:
        est = build_estimator(name, "pipeline", num_features=enc.width,
                              num_classes=max(2, len(enc.labels)), **(settings or {}).get(name, {}))
        model, secs = fit_timed(est, train)
        fm = FittedModel(name, model, secs, scoring_pipeline(task, enc, model))
        if name in ("elastic_net", "least_squares") and model.hasSummary:
            fm.extra["iterations"] = float(model.summary.totalIterations)
        fitted[name] = fm
    return enc, data, fitted


def run_indexed_experiment(spark: SparkSession, task: Task, raw: DataFrame, report_path: str | None,
                           models: tuple[str, ...] | None = None, models_root: str | None = None,
                           overwrite: bool = False, fraction: float = 0.7,
                           seed: int = 42, settings: dict[str, dict] | None = None) -> ExperimentRun:
    """Run one indexed experiment and write its report to ``report_path``.

    Binary tasks report ``auc_hard`` on train and test, multiclass tasks test
    ``accuracy`` and ``error``, regression tasks ``rmse`` and ``r2`` on both
    splits; every model adds ``fit_seconds``, linear regressions also
    ``iterations``. With ``models_root`` each scoring pipeline is saved under
    ``Models/<dataset>_<algorithm>``.
    """
    models = models or TASK_MODELS[task.dataset]
    enc, data, fitted = fit_indexed(spark, task, raw, models, fraction, seed, settings)
    try:
        parts = []
        for name, fm in fitted.items():
            parts.append(_indexed_metrics(task, name, fm.model.transform(data)))
            rows = [(task.dataset, name, "train", "fit_seconds", fm.seconds)]
            if "iterations" in fm.extra:
                rows.append((task.dataset, name, "train", "iterations", fm.extra["iterations"]))
            parts.append(scalar_rows(spark, rows))
        report = write_report(union_all(parts), report_path)
    finally:
        data.unpersist()
    saved = {}
    if models_root:
        for name, fm in fitted.items():
            rel = f"Models/{task.dataset}_{ALGORITHM_CODES[name]}"
            save_pipeline(fm.pipeline, f"{models_root.rstrip('/')}/{rel}", overwrite)
            saved[name] = rel
    return ExperimentRun(report, fitted, saved)


# --------------------------------------------------------------------------- formula


@dataclass(frozen=True)
class FormulaSpec:
    """An exact-split experiment: usable rows, their key and target, models, scores."""

    dataset: str
    key: str
    target: str
    classify: bool
    models: tuple[str, ...]
    metrics: tuple[str, ...]          # accuracy | rmse | squared_correlation
    splits: tuple[str, ...] = ("test",)


TARGET = "target__"


@dataclass
class FormulaFit:
    """Models fitted from one formula, with the stages that encode its terms and the target's labels."""

    encoders: PipelineModel
    labels: list[str]
    models: dict[str, FittedModel]


def fit_formula_models(train: DataFrame, terms: list[str], classify: bool, models: tuple[str, ...],
                       settings: dict[str, dict] | None = None) -> FormulaFit:
    """Fit models of the column ``TARGET`` on all ``terms``.

    ``train`` is laid out for training and misses no value. ``settings`` overrides the
    preset of single models. Each model's pipeline takes raw rows, with or without a target,
    and adds ``predicted``: null where a term is missing; a text that training did not have
    counts as a level of its own.
    """
    named = term_columns(train, terms)
    rows, labels = named.transform(train), []
    if classify:
        # Index the target first; the formula then takes it as a number.
        label_model = fit_label_indexer(train, TARGET, out=LABEL)
        labels = list(label_model.labels)
        rows = label_model.transform(rows).drop(TARGET).withColumnRenamed(LABEL, TARGET)
    formula = fit_formula(rows.select(TARGET, *map(term_name, terms)), TARGET, classify=False)
    encoded = formula.transform(rows)
    fitted: dict[str, FittedModel] = {}
    for name in models:
        est = build_estimator(name, "formula", **{"num_features": feature_width(encoded), "num_classes": max(2, len(labels)),
                                                  **(settings or {}).get(name, {})})
        model, secs = fit_timed(est, encoded)
        decoder = [IndexToString(inputCol=PREDICTION, outputCol=DECODED, labels=labels)] if classify else []
        value = SQLTransformer(statement=f"SELECT *, CASE WHEN _usable THEN {DECODED if classify else PREDICTION} END AS predicted FROM __THIS__")
        fitted[name] = FittedModel(name, model, secs, PipelineModel(stages=[named, formula, model, *decoder, value]))
    return FormulaFit(PipelineModel(stages=[named, formula]), labels, fitted)


def run_formula_experiment(spark: SparkSession, spec: FormulaSpec, usable: DataFrame,
                           report_path: str, test: DataFrame | None = None, fraction: float = 0.8,
                           seed: int = 123, settings: dict[str, dict] | None = None) -> ExperimentRun:
    """Fit ``target ~ .`` on an exact share of ``usable`` (or on all of it when
    ``test`` is supplied) and score the held-out rows without their label.

    ``usable`` holds the key, the target and the terms only, with no missing
    values. Predictions are decoded to the original label values and meet the
    held-out labels on (key, occurrence), never by position. ``settings`` overrides the
    preset of single models. Every fitted model comes with a pipeline for raw rows.
    """
    terms = [c for c in usable.columns if c not in (spec.key, spec.target)]
    if test is None:
        numbered = training_rows(usable, spec.key).persist(StorageLevel.MEMORY_AND_DISK)
        drawn = split_exact(numbered, spec.key, fraction, seed, occ=OCC)
    else:
        numbered = None
        drawn = (training_rows(usable, spec.key).withColumn("split", F.lit("train"))
                 .unionByName(training_rows(test, spec.key)
                              .withColumn("split", F.lit("test"))))
    drawn = drawn.select(spec.key, OCC, F.col(spec.target).alias(TARGET), *terms,
                         "split").persist(StorageLevel.MEMORY_AND_DISK)
    if numbered is not None:
        drawn.count()  # materialize the drawn rows, then release the numbered ones
        numbered.unpersist()
        numbered = None
    try:
        found = fit_formula_models(drawn.where(F.col("split") == "train"), terms, spec.classify, spec.models, settings)
        fitted = found.models
        parts = [scalar_rows(spark, [(spec.dataset, name, "train", "fit_seconds", fm.seconds)]) for name, fm in fitted.items()]

        scored_rows = drawn.where(F.col("split").isin(*spec.splits))
        pred = found.encoders.transform(scored_rows.drop(TARGET)).select(spec.key, OCC, FEATURES)
        target_type = dict(usable.dtypes)[spec.target]
        guesses = [f"_guess_{name}" for name in spec.models]
        for name, guess in zip(spec.models, guesses):
            kept = pred.columns
            pred = fitted[name].model.transform(pred)
            value = F.col(PREDICTION)
            if spec.classify:
                pred = IndexToString(inputCol=PREDICTION, outputCol=DECODED,
                                     labels=found.labels).transform(pred)
                value = F.col(DECODED).cast(target_type)
            pred = pred.select(*kept, value.alias(guess))
        # All models' predictions meet the held-out labels in one join.
        paired = (pred.drop(FEATURES)
                  .join(scored_rows.select(spec.key, OCC, "split", F.col(TARGET).alias("_truth")),
                        [spec.key, OCC], "inner"))
        score = {"accuracy": M.accuracy, "rmse": M.rmse, "squared_correlation": M.squared_correlation}
        scores = F.array(*[F.struct(F.lit(name).alias("model"), F.lit(metric).alias("metric"),
                                    score[metric]("_truth", guess).cast("double").alias("value"))
                           for name, guess in zip(spec.models, guesses) for metric in spec.metrics])
        parts.append(paired.groupBy("split").agg(scores.alias("_scores"))
                     .select(F.lit(spec.dataset).alias("dataset"), "split", F.inline("_scores")))
        report = write_report(union_all(parts), report_path)
    finally:
        drawn.unpersist()
        if numbered is not None:
            numbered.unpersist()
    return ExperimentRun(report, fitted)
