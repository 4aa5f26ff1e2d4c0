"""Running totals within groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from fitloom.sources.storage import written


def add_totals_before(rows: DataFrame, key: list[str], order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add, for every row, the sums over the rows of its group that come before it.

    ``totals`` names the new columns and what they add up; a group's first row gets
    0. Null keys form a group, and null comes first in the order. The rows are sorted
    by range, so that a large group lies in many partitions: each adds up its own part,
    and only groups that go on from one partition to the next need what lies before.
    """
    values = [v.alias(f"_of_{name}") for name, v in totals.items()]
    ranged = written(rows.select("*", *values).repartitionByRange(*key, *order)
                     .withColumn("_part", F.spark_partition_id()))
    parts = ranged.groupBy(*key, "_part").agg(*[F.sum(f"_of_{name}").alias(name) for name in totals])
    before = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(*[F.col(k).alias(f"_key_{k}") for k in key], F.col("_part").alias("_in"),
                           *[F.sum(name).over(before).alias(f"_to_{name}") for name in totals])
    carried = carried.where(F.col(f"_to_{next(iter(totals))}").isNotNull())
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key], F.col("_part") == F.col("_in"))
    inside = Window.partitionBy("_part", *key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumns({name: F.sum(f"_of_{name}").over(inside) for name in totals}).join(carried, same, "left")
    none = F.lit(0)
    return placed.select(*rows.columns, *[
        (F.coalesce(name, none) + F.coalesce(f"_to_{name}", none)).alias(name) for name in totals])
