"""Sessions of each user, kept up to date from a stream of events.

A session is a longest run of one user's events in which none comes more than a given
time after the one before. What is kept of a session is its first and last time and a
count for each class, so a batch is merged with sessions, never with old events. Every
batch writes all sessions of the users it touched to a folder of its own, and a user's latest
batch counts: a late event corrects sessions written long ago, even joins two into
one, and a batch replayed after a crash replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PARTS = "user string, started_at timestamp, ended_at timestamp, class string, readings long"


def merge_sessions(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Join parts of sessions that lie within the gap: a row for each session and class.

    Two sessions of a user are more than the gap apart, so a user has few of them,
    however many events there are.
    """
    order = Window.partitionBy("user").orderBy("started_at", "ended_at")
    until = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = until.isNull() | (F.unix_micros("started_at") - F.unix_micros(until) > gap_seconds * 1_000_000)
    numbered = (parts.withColumn("_begins", begins.cast("int"))
                .withColumn("_session", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    whole = Window.partitionBy("user", "_session")
    return (numbered.withColumns({"started_at": F.min("started_at").over(whole), "ended_at": F.max("ended_at").over(whole)})
            .groupBy("user", "started_at", "ended_at", "class").agg(F.sum("readings").alias("readings")))


def session_parts(events: DataFrame, time: str, gap_seconds: int) -> DataFrame:
    """Events counted by user, class and stretch of time; a stretch is as long as the gap, so it lies in one session."""
    stretch = F.floor(F.unix_micros(time) / F.lit(gap_seconds * 1_000_000))
    return (events.groupBy("user", "class", stretch.alias("_stretch"))
            .agg(F.min(time).alias("started_at"), F.max(time).alias("ended_at"), F.count("*").alias("readings"))
            .select("user", "started_at", "ended_at", "class", "readings"))


def _latest(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """Each user's sessions as the latest batch left them, of those ``before`` a given one."""
    rows = spark.read.schema(f"{PARTS}, batch long").option("basePath", output).parquet(f"{output}/batch=*")
    rows = rows if before is None else rows.where(F.col("batch") < before)
    last = rows.groupBy("user").agg(F.max("batch").alias("batch"))
    return rows.join(last, ["user", "batch"]).select("user", "started_at", "ended_at", "class", "readings")


def follow_sessions(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str, key: str = "reading_id",
                    time: str = "recorded_at", gap_seconds: int = 1_800, available_now: bool = True) -> StreamingQuery:
    """Start following the sessions of a stream of events with ``user`` and ``class``.

    An event that arrives again counts once, however late; the checkpoint keeps the keys
    for that. ``output`` belongs to this stream alone. Run it again after a stop and it
    goes on where it left off. Read the result with ``read_sessions``.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        parts = new = session_parts(batch, time, gap_seconds).persist()
        if batch_id:
            parts = new.unionByName(_latest(batch.sparkSession, output, batch_id).join(new.select("user").distinct(), "user", "left_semi"))
        merge_sessions(parts, gap_seconds).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        new.unpersist()

    writer = (stream.select(key, "user", time, "class").dropDuplicates([key]).writeStream
              .foreachBatch(merge_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """One row per session: user, started_at, ended_at, readings, and activity, its most frequent class (of equals the smallest)."""
    return _latest(spark, output).groupBy("user", "started_at", "ended_at").agg(
        F.sum("readings").alias("readings"), F.min_by("class", F.struct(-F.col("readings"), "class")).alias("activity"))
