"""Contiguous shards of nearly equal size, from prefix sums of bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fitloom.sources.storage import checkpointed

WHOLE_GROUP = 0.05


def shard_by_size(rows: DataFrame, order: list[str], size: str, shards: int, whole: float = WHOLE_GROUP) -> DataFrame:
    """Cut the rows, in the given order, into ``shards`` runs of nearly equal total size.

    Adds ``shard`` (from 0) and ``slot`` (position in the shard, without gaps). A
    range sort spreads the rows evenly, however many share one value of the first
    order column; each partition is summed, the few totals are added up in order,
    and every row learns the size that lies before it. A row belongs to the shard
    in whose stretch its middle byte falls.

    Rows that share the first order column are a group. A cut that falls into a group
    of at most ``whole`` of a shard's mean size moves to the group's nearer edge, so
    that the group stays in one shard; larger groups are cut where the target lies.
    A shard departs from the mean by at most one such group or one row.

    Sizes must be positive. The order should tell rows apart; rows equal in all
    order columns may change places between runs. An empty table gives an empty
    result. ``shard``, ``slot`` and names starting with an underscore are replaced.
    """
    sorted_rows = checkpointed(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    totals = sorted_rows.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    totals = totals.select(
        "_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(everything).alias("_total"))
    inside = Window.partitionBy("_part").orderBy(*order)
    placed = checkpointed(
        sorted_rows
        .withColumn("_end", F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_row", F.row_number().over(inside))
        .join(F.broadcast(totals), "_part")  # one row for each partition
        .withColumn("_end", F.col("_bytes_before") + F.col("_end"))
        .withColumn("_row", F.col("_rows_before") + F.col("_row"))
        .withColumn("_share", F.col("_total") / shards)
        .withColumn("_middle", F.col("_end") - F.col(size) / 2)
        .withColumn("_near", F.least(F.lit(shards - 1), F.floor(F.col("_middle") / F.col("_share"))).cast("int")))
    cuts = _cuts_at_groups(placed, order[0], size, shards, whole)
    below = F.broadcast(cuts.select(F.col("_cut").alias("_near"), F.col("_at").alias("_low")))  # one row for each shard
    above = F.broadcast(cuts.select((F.col("_cut") - 1).alias("_near"), F.col("_at").alias("_high")))
    moved = F.when(F.col("_middle") < F.col("_low"), -1).when(F.col("_middle") >= F.col("_high"), 1).otherwise(0)
    placed = placed.join(below, "_near", "left").join(above, "_near", "left").withColumn("shard", F.col("_near") + moved)
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (placed.join(F.broadcast(firsts), "shard")  # one row for each shard
            .withColumn("slot", F.col("_row") - F.col("_first"))
            .select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot"))


def _cuts_at_groups(placed: DataFrame, group: str, size: str, shards: int, whole: float) -> DataFrame:
    """The cuts that move to the edge of a small group: ``_cut``, the shard that begins there, and ``_at``, its new place."""
    start = F.col("_end") - F.col(size)
    first, last = F.floor(start / F.col("_share")) + 1, F.least(F.floor(F.col("_end") / F.col("_share")), F.lit(shards - 1))
    hit = (placed.where(first <= last)
           .select(F.col(group).alias("_group"), "_share", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("_cut")))
    split = F.broadcast(hit.select("_group").distinct())  # fewer rows than shards
    extent = (placed.join(split, F.col(group).eqNullSafe(F.col("_group")))
              .groupBy("_group").agg(F.min(start).alias("_from"), F.max("_end").alias("_to")))
    middle = F.col("_cut") * F.col("_share")
    edge = F.when(middle - F.col("_from") < F.col("_to") - middle, F.col("_from")).otherwise(F.col("_to"))
    return (hit.withColumnRenamed("_group", "_own").join(extent, F.col("_own").eqNullSafe(F.col("_group")))
            .where(F.col("_to") - F.col("_from") <= F.col("_share") * whole).select("_cut", edge.alias("_at")))


def text_size(text: Column) -> Column:
    """Bytes of a text in UTF-8, plus one for the line end that follows it (null: none)."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Put whole documents into shards of nearly equal bytes.

    Documents are ordered by a hash of their text and then by ``doc_id``, which
    shuffles the corpus and keeps equal texts next to each other. Copies of a text
    share a shard unless together they fill more than a twentieth of one. A null text
    counts as one without bytes. Returns doc_id, size, text_crc32, shard and slot.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = checkpointed(documents.select(
        "doc_id", text_size(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text")))
    return shard_by_size(narrow, ["_text", "doc_id"], "size", shards).drop("_text")
