"""The long-format report table: append runs, replace a rerun run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = ("run_id string, dataset string, model string, split string, "
                 "metric string, value double")
REPORT_COLUMNS = ["run_id", "dataset", "model", "split", "metric", "value"]


def append_run(report: DataFrame, folder: str, run_id: str) -> DataFrame:
    """Append one run's score rows to ``folder``, partitioned by ``run_id``.

    Writing overwrites only the partition of ``run_id`` (dynamic partition
    overwrite), so a rerun replaces its own rows and leaves other runs alone.
    Returns the whole report table read back.
    """
    rows = report.select(F.lit(run_id).alias("run_id"), "dataset", "model", "split",
                         "metric", "value")
    (rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(folder))
    return read_runs(report.sparkSession, folder)


def read_runs(spark, folder: str) -> DataFrame:
    """All runs, with the run's name as text even where it looks like a number."""
    return spark.read.schema(REPORT_SCHEMA).parquet(folder).select(*REPORT_COLUMNS)
