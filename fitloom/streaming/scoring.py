"""Score a stream of raw rows with a saved pipeline.

The pipeline is loaded once and applied to the streaming DataFrame; all of its
stages are stateless, so no row waits on event time and late rows are scored
like any other. Predictions are appended to a Parquet folder by the file sink,
whose commit log together with the checkpoint makes restarts neither lose nor
double rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fitloom.sources.models import load_pipeline
from fitloom.sources.schemas import WEARABLE_READINGS


def read_parquet_stream(spark: SparkSession, folder: str,
                        schema: T.StructType = WEARABLE_READINGS,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over Parquet files landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def score_stream(spark: SparkSession, stream: DataFrame, model_path: str, output: str,
                 checkpoint: str, keep: tuple[str, ...] = ("reading_id", "recorded_at"),
                 prediction_name: str = "predicted_class",
                 available_now: bool = True) -> StreamingQuery:
    """Append ``keep`` columns and the pipeline's prediction for every streamed row."""
    pipeline = load_pipeline(spark, model_path)
    scored = pipeline.transform(stream).select(*keep, F.col("predicted").alias(prediction_name))
    writer = (scored.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()
