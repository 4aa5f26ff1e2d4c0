"""Certainty of test scores, learning curves, and monthly retraining."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.operators.splits import split_fraction
from fitloom.plans import experiments as X
from fitloom.plans.datasets import TASKS
from fitloom.plans.retraining import retrain_monthly
from fitloom.sources.schemas import read_table


def _experiment(spark, folder: str, dataset: str) -> dict:
    task = TASKS[dataset]
    run = X.run_indexed_experiment(spark, task, read_table(spark, folder, task.table), None)
    return {(r.model, r.metric): r.value for r in run.report.collect() if r.split == "test"}


def test_new_genders_and_classes_do_not_stop_a_month(spark, medium, tmp_path):
    task = TASKS["wearable"]
    april = F.col("recorded_at") >= F.lit("2026-04-01").cast("timestamp")
    # Made up for the test: one class and one gender at first, others only from April on.
    raw = (read_table(spark, medium, task.table).where("recorded_at < '2026-05-01'")
           .withColumn("class", F.when(april, F.col("class")).otherwise("resting"))
           .withColumn("gender", F.when(april, "new").otherwise("old")))
    found = retrain_monthly(task, raw, "recorded_at", ("gender",), str(tmp_path / "model")).collect()
    assert [(r.month, r.current_accuracy, r.replaced) for r in found] == [(dt.date(2026, 4, 1), 0, True)]
    assert retrain_monthly(task, raw.limit(0), "recorded_at", ("gender",), str(tmp_path / "none")).count() == 0
