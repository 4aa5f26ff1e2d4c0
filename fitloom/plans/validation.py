"""Choose and judge classifiers by cross-validation over folds of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions import metrics as M
from fitloom.operators.estimators import FEATURES, LABEL, PREDICTION, build_estimator
from fitloom.operators.splits import assign_folds, split_fraction
from fitloom.plans.datasets import Task
from fitloom.plans.experiments import (fit_encoding, scoring_pipeline, training_rows, union_all)
from fitloom.sources.models import save_pipeline
from fitloom.sources.storage import fresh_folder

FOLD_SEED = 7


def model_settings(model: str, setting: str, width: int, classes: int) -> dict:
    """Estimator settings of a candidate: the trees of a forest, or a perceptron's hidden layers ('100,100')."""
    if model == "random_forest":
        return {"numTrees": int(setting)}
    if model == "mlp":
        return {"layers": [width, *map(int, setting.split(",")), classes]}
    raise ValueError(f"no setting is known for model {model!r}")


def select_model(task: Task, raw: DataFrame, candidates: Sequence[tuple[str, str]], model_path: str,
                 folds: int = 3, fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Choose a classifier among ``candidates``, pairs of model and setting, by cross-validation.

    Each key of the train split belongs to one fold. A candidate's ``cv_accuracy`` is its
    mean accuracy on each fold after a fit on the others. The best one, of equals the
    first, is fitted again on the whole train split, scored once on the test split and
    saved with its encoders to ``model_path``.

    Test rows have no part in the choice: train rows are numbered and laid out on their
    own. Returns a row for each candidate: model, setting, cv_accuracy, chosen and
    test_accuracy (null unless chosen).
    """
    usable = split_fraction(task.usable(raw), task.key, fraction, seed).persist(StorageLevel.MEMORY_AND_DISK)
    encoding = fit_encoding(task, usable, task.categorical)
    classes = max(2, len(encoding.labels))

    def encoded(side: str) -> DataFrame:
        rows = usable.where(F.col("split") == side).drop("split")
        return encoding.transform(training_rows(rows, task.key)).select(task.key, LABEL, FEATURES)

    train = assign_folds(encoded("train"), task.key, folds, FOLD_SEED).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        estimators = [build_estimator(model, num_features=encoding.width, num_classes=classes,
                                      **model_settings(model, setting, encoding.width, classes))
                      for model, setting in candidates]
        # Folds without rows, as in a very small table, say nothing.
        filled = [r.fold for r in train.select("fold").distinct().orderBy("fold").collect()]
        if len(filled) < 2:
            raise ValueError("cross-validation needs train rows in two folds at least")
        scores = []
        for estimator in estimators:
            found = [_accuracy(estimator.fit(train.where(F.col("fold") != fold)), train.where(F.col("fold") == fold))
                     for fold in filled]
            scores.append(sum(found) / len(found))
        best = scores.index(max(scores))
        winner = estimators[best].fit(train)
        test_accuracy = _accuracy(winner, encoded("test"))
    finally:
        train.unpersist()
        usable.unpersist()
    save_pipeline(scoring_pipeline(task, encoding, winner), model_path)
    return raw.sparkSession.createDataFrame(
        [(model, setting, score, i == best, test_accuracy if i == best else None)
         for i, ((model, setting), score) in enumerate(zip(candidates, scores, strict=True))],
        "model string, setting string, cv_accuracy double, chosen boolean, test_accuracy double")


def _accuracy(model, rows: DataFrame) -> float | None:
    return model.transform(rows).agg(M.accuracy(LABEL, PREDICTION)).first()[0]


def accuracy_on_unseen(task: Task, raw: DataFrame, group: str, folds: int = 5) -> DataFrame:
    """How well a forest does on each value of ``group`` when fitted without any of its rows.

    ``group`` is one of the task's categories and is not a feature here. Each of its
    values belongs, with all rows, to one fold, which a forest fitted on the other folds
    predicts. Returns a row for each value: the group, rows, correct and accuracy.
    """
    usable = task.usable(raw).persist(StorageLevel.MEMORY_AND_DISK)
    encoding = fit_encoding(task, usable, tuple(c for c in task.categorical if c != group))
    data = (assign_folds(encoding.transform(training_rows(usable, task.key)), group, folds, FOLD_SEED)
            .select(group, "fold", LABEL, FEATURES).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        filled = [r.fold for r in data.select("fold").distinct().orderBy("fold").collect()]
        if len(filled) < 2:
            raise ValueError(f"values of {group} fall into one fold; nothing is left to fit on")
        forest = build_estimator("random_forest")
        scored = union_all([forest.fit(data.where(F.col("fold") != fold)).transform(data.where(F.col("fold") == fold))
                            .select(group, (F.col(LABEL) == F.col(PREDICTION)).alias("_hit")) for fold in filled])
        path = fresh_folder(raw.sparkSession, "tables", "accuracy_on_unseen")
        (scored.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), F.count_if("_hit").alias("correct"))
         .withColumn("accuracy", F.col("correct") / F.col("rows")).write.parquet(path))
    finally:
        data.unpersist()
        usable.unpersist()
    return raw.sparkSession.read.parquet(path)
