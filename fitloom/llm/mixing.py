"""Mix sources to target weights by dependent rounding of copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from fitloom.sources.storage import checkpointed

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weight: Column, limit: float = 3.0) -> DataFrame:
    """Share the total size among sources by weight, none above ``limit`` times its own size.

    ``sizes`` has a row (source, source_size) for each source. What a source can't
    take is shared again by weight among the others, until none is above its limit.
    With a common level, each source gets the smaller of its limit and its weight
    times the level; taking sources in the order in which they reach their limit,
    the right level is the highest of those that the first 0, 1, 2, ... full
    sources leave for the rest. Adds ``target``.
    """
    ordered = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = lambda c, total: F.sum(total).over(everything) - F.coalesce(F.sum(c).over(before), F.lit(0.0))
    return (sizes.withColumn("_weight", weight.cast("double"))
            .withColumn("_cap", F.col("source_size") * F.lit(limit))
            .withColumn("_level", left("_cap", "source_size") / left("_weight", "_weight"))
            .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(everything)))
            .drop("_weight", "_cap", "_level"))


def repeated_weights(weights: list[float]) -> Column:
    """Weights dealt to the sources in code-point order, null last, over and over."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))


def round_copies(shares: DataFrame, group: str, seed: int, fan: int = 64) -> DataFrame:
    """Round each row's mass to 0 or to its whole size so that every group keeps its total mass.

    ``shares`` has ``key``, ``size``, ``mass`` (0 to size) and ``rows``, the number of rows
    of the group, besides the group's column. Rows are paired. A pair moves mass from
    one row to the other, in a random direction with odds that keep each row's
    expected mass, until one of the two is empty or full; the other one goes on to
    the next pair. About ``fan`` rows meet in one array; each array leaves one
    undecided row, and these meet again, in a tree whose depth is the logarithm of
    the rows. The one row left for each group takes the nearer end, so a group misses
    its total by at most half of one row's size. Returns the group, key, size and
    ``extra`` (0 or 1). The result depends only on rows and seed.
    """
    waiting = checkpointed(shares.select(group, "rows", "key", F.col("size").cast("double").alias("size"), "mass",
                                         F.xxhash64(F.lit(seed), "key").alias("luck")))
    left = waiting.agg(F.max("rows")).first()[0] or 0
    state = ("struct<open:struct<key:bigint,size:double,mass:double,luck:bigint>,"
             "done:array<struct<key:bigint,size:double,extra:int>>>")
    decided, level = [], 0
    while True:
        cells = F.ceil(F.col("rows") / fan)
        met = (waiting.groupBy(group, cells.alias("rows"), F.pmod(F.xxhash64(F.lit(level), "luck"), cells).alias("cell"))
               .agg(F.array_sort(F.collect_list(F.struct("size", "luck", "key", "mass"))).alias("_all")))
        met = checkpointed(met.select(group, "rows", F.expr(f"""
            aggregate(slice(_all, 2, size(_all)),
                cast(named_struct('open', named_struct('key', _all[0].key, 'size', _all[0].size, 'mass', _all[0].mass,
                                                       'luck', _all[0].luck), 'done', array()) as {state}),
                (s, x) -> {_pair(state, level, seed)})""").alias("_end")))
        decided.append(met.select(group, F.explode("_end.done").alias("d")).select(group, "d.*"))
        waiting = met.select(group, "rows", "_end.open.*")
        if left <= fan:
            decided.append(waiting.select(group, "key", "size", (F.col("mass") * 2 > F.col("size")).cast("int").alias("extra")))
            return checkpointed(reduce(DataFrame.union, decided))
        left, level = -(-left // fan), level + 1


def _pair(state: str, level: int, seed: int) -> str:
    """SQL: let the undecided row s.open meet row x, and keep the one that stays undecided."""
    gain, loss = "least(s.open.size - s.open.mass, x.mass)", "least(s.open.mass, x.size - x.mass)"
    chance = f"(pmod(xxhash64({seed}, {level}, s.open.luck, x.luck), 1048576) + 0.5D) / 1048576"
    opened = lambda r, mass: f"named_struct('key', {r}.key, 'size', {r}.size, 'mass', {mass}, 'luck', {r}.luck)"
    result = lambda open_, key, extra: (
        f"cast(named_struct('open', {open_}, 'done', concat(s.done, array(named_struct('key', {key}.key, 'size', {key}.size, 'extra', {extra})))) as {state})")
    return f"""case
        when {chance} * ({gain} + {loss}) < {loss} then
            case when s.open.size - s.open.mass <= x.mass
                 then {result(opened('x', 'x.mass - (s.open.size - s.open.mass)'), 's.open', 1)}
                 else {result(opened('s.open', 's.open.mass + x.mass'), 'x', 0)} end
        when s.open.mass <= x.size - x.mass
             then {result(opened('x', 'x.mass + s.open.mass'), 's.open', 0)}
             else {result(opened('s.open', 's.open.mass - (x.size - x.mass)'), 'x', 1)} end"""


def mix_sources(documents: DataFrame, weights: list[float], limit: float = 3.0, seed: int = 17) -> DataFrame:
    """How many copies of each document a mix of all sources takes.

    Sizes are words. The mix is as large as the corpus; each source's part follows
    its weight, within ``limit`` times what the source has. Every document of a
    source gets the same share: the whole part of the share is taken of each, and
    the fraction is rounded across documents.

    Long documents are rounded first. What a source then misses or has too much is
    spread over its shorter documents before these are rounded, so that a source
    misses its target by about half of a short document. Only a source whose shorter
    documents can't make up for one long document misses by more, by half of that one.

    Null sources form a source of their own, the last. Null and empty texts have size
    0. Documents need distinct ids; rows that repeat an id share one decision.
    Returns doc_id, size, source_size, target and copies.
    """
    narrow = checkpointed(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean"))
    targets = checkpointed(source_targets(sources, repeated_weights(weights), limit))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    each = checkpointed(_with_source(narrow, targets).select(
        F.col("doc_id").alias("key"), "source", "size", "source_size", "target", F.floor(share).alias("whole"),
        (share - F.floor(share)).alias("part"), (F.col("size") >= F.col("mean")).alias("long")))
    long, short = each.where("long"), each.where("not long")
    mass = F.col("size") * F.col("part")
    counts = long.groupBy("source").agg(F.count("*").alias("rows"))
    first = round_copies(_with_source(long.withColumn("mass", mass), counts), "source", seed)

    missed = long.groupBy("source").agg(F.sum(mass).alias("due")).join(
        first.groupBy(F.col("source").alias("_source")).agg(F.sum(F.col("size") * F.col("extra")).alias("taken")),
        F.col("source").eqNullSafe(F.col("_source"))).select("source", (F.col("due") - F.col("taken")).alias("missed"))
    room = _with_source(short.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("room")), missed)
    moved = F.coalesce(F.col("missed") / F.nullif("room", F.lit(0)), F.lit(0.0))
    share = F.least(F.lit(limit), F.greatest(F.lit(0.0), F.col("whole") + F.col("part") + moved))
    short = checkpointed(_with_source(short, room).withColumn("share", share)
                         .withColumn("whole", F.floor("share")).withColumn("part", F.col("share") - F.col("whole")))
    second = round_copies(short.withColumn("mass", mass), "source", seed + 1)

    extra = first.union(second).groupBy("key").agg(F.max("extra").alias("extra"))
    return long.union(short.select(long.columns)).join(extra, "key").select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("whole") + F.col("extra")).cast("int").alias("copies"))


def _with_source(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Add the columns of a table that has one row for each source."""
    named = by_source.withColumnRenamed("source", "_source")
    return rows.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
