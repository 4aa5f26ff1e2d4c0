"""What came before: each row with the latest earlier row of its group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_AGES = 12  # a bucket of time is this many times as long as the oldest row that counts


def latest_earlier(rows: DataFrame, group: str, time: str, key: str, carry: dict[str, Column], max_seconds: int) -> DataFrame:
    """Add ``previous``: the latest row of the same group that is strictly earlier, by ``max_seconds`` at most.

    It is a struct of ``at`` (microseconds), ``key`` and the columns of ``carry``, and null where there
    is none. Of several rows at that time the one with the greatest key counts. ``key`` names rows.

    Time is cut into buckets. A row at the end of a bucket is also shown to the next one, which may
    look back at it, so a group of any size is spread over the cluster and no row looks further.
    """
    age = max_seconds * 1_000_000
    at, length = F.unix_micros(time), BUCKET_AGES * age
    own = F.floor(at / F.lit(length)).cast("long")
    seen = (rows.withColumns({"_at": at, "_home": own,
                              "_row": F.struct(at.alias("at"), F.col(key).alias("key"), *[v.alias(c) for c, v in carry.items()])})
            .withColumn("_bucket", F.explode(F.array_distinct(F.array("_home", F.floor((F.col("_at") + age) / F.lit(length)).cast("long"))))))
    before = Window.partitionBy(group, "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = seen.withColumn("_last", F.max("_row").over(before)).where(F.col("_bucket") == F.col("_home"))
    return found.select(*rows.columns, F.when(F.col("_at") - F.col("_last.at") <= age, F.col("_last")).alias("previous"))
