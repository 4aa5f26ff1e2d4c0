"""Cross-validated choice of models, forests on unseen wearers, and accuracy of a saved model in use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import duck
from fitloom.operators.splits import split_fraction
from fitloom.plans import jobs as J
from fitloom.plans.datasets import TASKS
from fitloom.plans.validation import accuracy_on_unseen, select_model
from fitloom.sources.models import load_pipeline
from fitloom.sources.schemas import read_table
from fitloom.streaming.monitoring import monitor_accuracy, read_daily_accuracy
from fitloom.streaming.scoring import read_parquet_stream


def test_test_rows_have_no_part_in_the_choice(spark, medium, tmp_path):
    task = TASKS["terrain"]
    raw = read_table(spark, medium, task.table)
    candidates = [("mlp", "4"), ("random_forest", "3"), ("random_forest", "3")]
    first = select_model(task, raw, candidates, str(tmp_path / "first")).collect()
    assert [(r.model, r.setting) for r in first] == candidates
    assert [r.chosen for r in first] == [False, True, False]  # of equals the first
    assert first[1].cv_accuracy == first[2].cv_accuracy == max(r.cv_accuracy for r in first)
    assert [r.test_accuracy is None for r in first] == [True, False, True]

    split = split_fraction(raw, task.key)
    held = split.where("split = 'test'").select(task.key, F.col(task.label).cast("double").alias("truth"))
    scored = load_pipeline(spark, str(tmp_path / "first")).transform(raw).where("_usable").join(held.distinct(), task.key)
    assert scored.agg(F.avg((F.col("predicted").cast("double") == F.col("truth")).cast("int"))).first()[0] == pytest.approx(first[1].test_accuracy)

    # Made up for the test: most test cells are missing, and the others lie at sea level.
    changed = (split.where(f"split = 'train' or {task.key} % 5 = 0")
               .withColumn("_c0", F.when(F.col("split") == "train", F.col("_c0")).otherwise(0)).drop("split"))
    again = select_model(task, changed, candidates[1:], str(tmp_path / "again")).collect()
    assert [r.cv_accuracy for r in again] == [r.cv_accuracy for r in first[1:]]


def test_unknown_models_and_single_groups_are_refused(spark, medium, tmp_path):
    with pytest.raises(ValueError, match="no setting"):
        select_model(TASKS["terrain"], read_table(spark, medium, "terrain_cells"), [("linear_svm", "1")], str(tmp_path / "m"))
    one = read_table(spark, medium, "wearable_readings").where("user = 'ember_finch'")
    with pytest.raises(ValueError, match="one fold"):
        accuracy_on_unseen(TASKS["wearable"], one, "user")


def test_forests_never_see_the_wearer_they_predict(spark, medium):
    task = TASKS["wearable"]
    raw = read_table(spark, medium, task.table)
    # Made up for the test: one wearer does something that nobody else does.
    raw = raw.withColumn("class", F.when(F.col("user") == "ember_finch", "flying").otherwise(F.col("class")))
    found = {r.user: r for r in accuracy_on_unseen(task, raw, "user").collect()}
    want = {r.user: r["count"] for r in task.usable(raw).groupBy("user").count().collect()}
    assert {user: r.rows for user, r in found.items()} == want
    assert found["ember_finch"].correct == 0
    assert all(r.accuracy == r.correct / r.rows for r in found.values())
    others = [r for user, r in found.items() if user != "ember_finch"]
    assert sum(r.correct for r in others) > 0.5 * sum(r.rows for r in others)


def test_daily_accuracy_follows_late_readings(spark, medium, tmp_path):
    model = J.save_forest(spark, medium)
    raw = read_table(spark, medium, "wearable_readings")
    scored = load_pipeline(spark, model).transform(raw).select("recorded_at", "class", "predicted").toPandas()
    scored["day"] = scored.recorded_at.dt.date
    want = {day: (len(own), int(own.predicted.isna().sum()), int((own.predicted == own["class"]).sum())) for day, own in scored.groupby("day")}

    zone = spark.conf.get("spark.sql.session.timeZone")
    output, checkpoint = str(tmp_path / "daily"), str(tmp_path / "checkpoint")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        for part in (2, 0, 1):  # every day has readings in each delivery, so written days change
            raw.where(F.col("reading_id") % 3 == part).write.parquet(str(tmp_path / f"landed/part={part}"))
            stream = read_parquet_stream(spark, str(tmp_path / "landed/*"))
            monitor_accuracy(spark, stream, model, output, checkpoint).awaitTermination()
        rows = read_daily_accuracy(spark, output).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.day: (r.readings, r.unscored, r.correct) for r in rows} == want
    assert all(r.accuracy == pytest.approx(r.correct / (r.readings - r.unscored)) for r in rows)
    days = duck(medium).sql("SELECT CAST(recorded_at AS DATE), count(*) FROM wearable_readings GROUP BY 1").fetchall()
    assert {r.day: r.readings for r in rows} == dict(days)
