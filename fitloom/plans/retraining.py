"""Retrain a classifier month by month and keep the new one only where it predicts fresh rows better."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.cleaning import quote
from fitloom.operators.estimators import LABEL, PREDICTION, build_estimator
from fitloom.operators.splits import split_fraction
from fitloom.plans.datasets import Task
from fitloom.plans.experiments import DECODED, fit_encoding, training_rows
from fitloom.sources.models import save_pipeline
from fitloom.streaming.monitoring import utc_day

MONTH_SCHEMA = "month date, held_out long, current_accuracy double, new_accuracy double, replaced boolean"


def fit_forest(task: Task, rows: DataFrame, categorical: tuple[str, ...]) -> PipelineModel:
    """A forest fitted on usable rows, with encoders of its own, as a pipeline that adds ``predicted``.

    A category that it has not seen counts as the most frequent one, so that it doesn't stop a
    prediction; a category with one value only says nothing and is left out. Rows that miss a
    feature get null.
    """
    varied = rows.agg(*[F.min(c) < F.max(c) for c in categorical]).first() if categorical else ()
    encoding = fit_encoding(task, rows, tuple(c for c, more in zip(categorical, varied, strict=True) if more))
    labels = encoding.labels if len(encoding.labels) > 1 else [*encoding.labels, ""]  # a forest needs two classes
    encoded = encoding.transform(rows).withMetadata(LABEL, {"ml_attr": {"type": "nominal", "name": LABEL, "vals": labels}})
    forest = build_estimator("random_forest").fit(encoded)
    complete = " AND ".join([*[f"NOT isnan({quote(c)}) AND {quote(c)} IS NOT NULL" for c in encoding.numeric],
                             *[f"{quote(c)} IS NOT NULL" for c in categorical]])
    return PipelineModel(stages=[
        *encoding.stages, forest, IndexToString(inputCol=PREDICTION, outputCol=DECODED, labels=labels),
        SQLTransformer(statement=f"SELECT *, CASE WHEN {complete} THEN {DECODED} END AS predicted FROM __THIS__")])


def _accuracies(task: Task, rows: DataFrame, forests: list[PipelineModel]) -> tuple:
    """Number of ``rows`` and each forest's accuracy on them, in one pass."""
    guesses = [f"_guess_{i}" for i in range(len(forests))]
    for forest, guess in zip(forests, guesses, strict=True):
        rows = forest.transform(rows).select(*rows.columns, F.col("predicted").alias(guess))
    hit = lambda guess: F.col(guess).eqNullSafe(F.col(task.label).cast("string")).cast("int")
    return tuple(rows.agg(F.count(F.lit(1)), *[F.avg(hit(guess)) for guess in guesses]).first())


def retrain_monthly(task: Task, raw: DataFrame, time: str, categorical: tuple[str, ...], model_path: str,
                    held_out: float = 0.3, seed: int = 42) -> DataFrame:
    """Replay the months of ``raw``: fit a new forest in each, and replace the current one if the new one is better.

    The first month (in UTC) with usable rows gives the first forest. In each later one a share of
    its keys is held out, a new forest is fitted on all other rows so far, and both
    forests predict the rows held out. Only a higher accuracy replaces the current forest.
    The one that is current at the end is saved to ``model_path`` as a pipeline for raw rows,
    encoders included, and replaces an earlier one there; without usable rows nothing is saved.

    Returns a row for each later month: month, held_out (rows), current_accuracy, new_accuracy
    (null if no row was held out) and replaced. Rows without a time take no part.
    """
    spark = raw.sparkSession
    month = F.trunc(utc_day(F.col(time)), "month")
    usable = task.usable(raw, time).withColumn("_month", month).drop(time).where("_month IS NOT NULL")
    usable = usable.persist(StorageLevel.MEMORY_AND_DISK)
    rows = split_fraction(training_rows(usable, task.key), task.key, 1 - held_out, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = [r[0] for r in rows.select("_month").distinct().orderBy("_month").collect()]
        if not months:
            return spark.createDataFrame([], MONTH_SCHEMA)
        current = fit_forest(task, rows.where(F.col("_month") == months[0]), categorical)
        report = []
        for now in months[1:]:
            fresh = (F.col("_month") == now) & (F.col("split") == "test")
            new = fit_forest(task, rows.where((F.col("_month") <= now) & ~fresh), categorical)
            n, old_score, new_score = _accuracies(task, rows.where(fresh), [current, new])
            replaced = n > 0 and new_score > old_score
            report.append((now, n, old_score, new_score, replaced))
            current = new if replaced else current
    finally:
        rows.unpersist()
        usable.unpersist()
    repair = task.repair_stage()
    save_pipeline(PipelineModel(stages=[*([repair] if repair else []), current]), model_path, overwrite=True)
    return spark.createDataFrame(report, MONTH_SCHEMA)
