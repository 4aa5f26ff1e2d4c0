"""Ingest delimited reading files as they land in a folder.

The stream reads text with the table's declared schema (never inferred), keeps
its progress in a checkpoint, and writes each micro-batch to its own folder
``stream=<id>/batch=<id>`` with overwrite. A batch replayed after a crash therefore
replaces its own output instead of doubling it, and the file source's
checkpoint guarantees that no file is read twice or skipped across restarts.
Lines that do not parse go to a quarantine folder, one text line each.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fitloom.sources.csv import TIMESTAMP_FORMAT, with_corrupt_column
from fitloom.sources.schemas import WEARABLE_READINGS

CORRUPT = "_corrupt_record"
_NULL_MARK = "\u0000"


def read_delimited_stream(spark: SparkSession, landing: str,
                          schema: T.StructType = WEARABLE_READINGS, sep: str = ";",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over header-carrying delimited files in ``landing``.

    Unquoted empty fields are null, quoted empty fields are empty text, and a
    malformed line keeps its raw text in ``_corrupt_record``.
    """
    reader = (spark.readStream.format("csv").schema(with_corrupt_column(schema, CORRUPT))
              .option("sep", sep).option("header", True).option("quote", '"')
              .option("escape", '"').option("nullValue", _NULL_MARK).option("emptyValue", "")
              .option("nanValue", "NaN").option("timestampFormat", TIMESTAMP_FORMAT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def batch_folder(batch: DataFrame, batch_id: int, checkpoint: str) -> str:
    """A micro-batch's own folder, the same when it is replayed.

    The stream's id lies in its checkpoint, so two streams may write to one table.
    """
    stream = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"stream={stream}/batch={batch_id}"


def _writer(table: str, quarantine: str, checkpoint: str, columns: list[str]):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(batch, batch_id, checkpoint)
        batch = batch.persist()
        try:
            good = batch.where(F.col(CORRUPT).isNull()).select(*columns)
            bad = batch.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("value"))
            good.write.mode("overwrite").parquet(f"{table}/{folder}")
            bad.write.mode("overwrite").text(f"{quarantine}/{folder}")
        finally:
            batch.unpersist()
    return write_batch


def ingest_readings(spark: SparkSession, landing: str, table: str, checkpoint: str,
                    quarantine: str, schema: T.StructType = WEARABLE_READINGS,
                    sep: str = ";", available_now: bool = True) -> StreamingQuery:
    """Start appending the files of ``landing`` to the Parquet table at ``table``.

    With ``available_now`` the query processes what has landed and stops; run
    it again after more files land and it continues where it left off.
    """
    stream = read_delimited_stream(spark, landing, schema, sep)
    writer = (stream.writeStream.foreachBatch(_writer(table, quarantine, checkpoint, schema.fieldNames()))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table: str,
                  schema: T.StructType = WEARABLE_READINGS) -> DataFrame:
    """The ingested table, in the declared column order, without the folder columns."""
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantined raw lines."""
    return spark.read.text(quarantine).select("value")
