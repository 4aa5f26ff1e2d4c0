"""Watch a saved classifier in use: its accuracy per day, from labelled rows as they arrive.

Counts per day are the stream's state, which its checkpoint keeps. Every micro-batch
writes the days that it changed, as they now stand, to a folder of its own; a day's
latest row counts. So a late row corrects a day that was written long ago, and a batch
replayed after a crash replaces its own output. State grows with days, not with rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fitloom.sources.models import load_pipeline
from fitloom.streaming.ingest import batch_folder

COUNTS = "day date, readings long, unscored long, correct long"


def utc_day(time: Column) -> Column:
    """Calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def daily_counts(scored: DataFrame, time: str, label: str) -> DataFrame:
    """Rows per day: all (``readings``), without a prediction (``unscored``), and rightly predicted (``correct``)."""
    return scored.groupBy(utc_day(F.col(time)).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("predicted").isNull()).alias("unscored"),
        F.count_if(F.col("predicted") == F.col(label)).alias("correct"))


def monitor_accuracy(spark: SparkSession, stream: DataFrame, model_path: str, output: str, checkpoint: str,
                     time: str = "recorded_at", label: str = "class", available_now: bool = True) -> StreamingQuery:
    """Start scoring labelled rows with the pipeline at ``model_path`` and keep counts per day in ``output``.

    With ``available_now`` the query processes what has landed and stops; run it again
    and it goes on where it left off. Read the result with ``read_daily_accuracy``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{output}/{batch_folder(batch, batch_id, checkpoint)}")

    scored = load_pipeline(spark, model_path).transform(stream)
    writer = (daily_counts(scored, time, label).writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_accuracy(spark: SparkSession, output: str) -> DataFrame:
    """One row per day: day, readings, unscored, correct and accuracy (null if no row was scored).

    Streams that write to one folder count different rows; their counts are added up.
    """
    written = spark.read.schema(f"{COUNTS}, stream string, batch long").parquet(output)
    latest = written.groupBy("stream", "day").agg(F.max_by(F.struct("readings", "unscored", "correct"), "batch").alias("_now"))
    totals = latest.groupBy("day").agg(*[F.sum(f"_now.{c}").alias(c) for c in ("readings", "unscored", "correct")])
    scored = F.col("readings") - F.col("unscored")
    return totals.withColumn("accuracy", F.when(scored > 0, F.col("correct") / scored))
