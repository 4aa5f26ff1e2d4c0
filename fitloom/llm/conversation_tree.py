"""All beginnings that conversations share, as one tree.

A conversation's turns stand in positional columns, eight to a block, and ROLLUP over
them forms every beginning at once. A later block is keyed by the node at which the
block before it ends, so conversations of any length need the same few passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fitloom.llm.grouping import written
from fitloom.llm.mixing import WORD
from fitloom.operators.running import add_totals_before

BLOCK = 8
TURNS = [f"turn{i}" for i in range(BLOCK)]
ORDER = ["turn", "_role", "_start", "_turn_id"]
KEY_LENGTH = 100
IDS_IN_A_PIECE = 10_000
NUMBER = "decimal(38,0)"


def _number(text: Column, digits: int) -> Column:
    """The first hexadecimal digits (up to 30) of a text's checksum, as a number."""
    half = digits // 2
    high, low = (F.conv(F.substring(F.md5(text), first, half), 16, 10).cast(NUMBER) for first in (1, half + 1))
    return (high * F.lit(16 ** half).cast(NUMBER) + low).cast(NUMBER)


def _with_order(turns: DataFrame) -> DataFrame:
    """Add what puts turns in order: short keys only, however long a text is."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.withColumns({"_role": F.substring(role, 1, KEY_LENGTH), "_start": F.substring(text, 1, KEY_LENGTH),
                              "_turn_id": _number(F.concat(F.length(role), F.lit(":"), role, text), 30)})


def number_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` in its conversation, from 0: by turn, null first.

    Turns of one number follow in the order of role and text, each by its first 100
    characters and then by a checksum.
    """
    return add_totals_before(_with_order(turns), ["conv_id"], ORDER, {"position": F.lit(1)}).drop(*ORDER[1:])


def _node(turns: Column) -> Column:
    """Number of the node that the given turns of a block lead to from the node ``prior``."""
    name = F.concat_ws(",", F.col("block").cast("string"), F.transform(turns, lambda t: t["id"].cast("string")))
    return F.when(F.size(turns) > 0, _number(name, 24)).otherwise(F.lit(0).cast(NUMBER))


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each eight turns of a conversation, in columns; conversations without turns have one empty row."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    narrow = _with_order(turns).withColumn("words", words).select("conv_id", *ORDER, "words")
    placed = add_totals_before(narrow, ["conv_id"], ORDER, {"position": F.lit(1), "before": F.col("words")})
    cells = placed.select("conv_id", F.floor(F.col("position") / BLOCK).alias("block"), "words",
                          (F.col("position") % BLOCK).alias("at"), F.col("_turn_id").alias("id"), "before")
    empty = conversations.select("conv_id", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("words"))
    columns = [F.max(F.when(F.col("at") == i, F.col(c))).alias(f"{c}{i}") for i in range(BLOCK) for c in ("id", "before")]
    rows = cells.unionByName(empty, allowMissingColumns=True).groupBy("conv_id", "block").agg(F.sum("words").alias("words"), *columns)
    rows = rows.select("conv_id", "block", "words", *[
        F.when(F.col(f"id{i}").isNotNull(), F.struct(F.col(f"id{i}").alias("id"), F.col(f"before{i}").alias("before"))).alias(t)
        for i, t in enumerate(TURNS)])
    rows = rows.withColumn("step", _node(F.array_compact(F.array(*TURNS))))
    return written(add_totals_before(rows, ["conv_id"], ["block"], {"prior": F.col("step")})
                   .withColumn("prior", F.col("prior").cast(NUMBER)))


def _rolled_up(blocks: DataFrame, *aggregates: str) -> DataFrame:
    """Aggregate the members of every node: its number, its parent's, its depth and the words before its last turn."""
    columns = ", ".join(TURNS)
    groups = blocks.sparkSession.sql(
        f"SELECT block, prior, {columns}, {BLOCK} - bit_count(grouping_id()) AS level, {', '.join(aggregates)} "
        f"FROM {{blocks}} GROUP BY block, prior, ROLLUP({columns})", blocks=blocks)
    path = F.array_compact(F.array(*TURNS))
    node, parent = F.col("prior") + _node(F.col("path")), F.col("prior") + _node(F.slice("path", F.lit(1), F.greatest(F.col("level") - 1, F.lit(0))))
    return (groups.withColumn("path", path)
            .where("size(path) = level and (level > 0 or block = 0)")  # else the members end before this turn
            .select(node.cast(NUMBER).alias("node"), F.when(F.col("level") + F.col("block") > 0, parent.cast(NUMBER)).alias("parent"),
                    (F.col("block") * BLOCK + F.col("level")).alias("depth"),
                    F.coalesce(F.try_element_at("path", F.lit(-1))["before"], F.lit(0)).alias("before"),
                    *[a.split(" AS ")[1] for a in aggregates]))


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum for each node over its pieces of text, which arrive in order."""
    node, running = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if own != node:
                done.append((node, running))
                node, running = own, sha256(ids.encode())
            else:
                running.update(b"," + ids.encode())
        yield _hashes(done)
    yield _hashes([(node, running)])


def _hashes(done: list[tuple]) -> pa.RecordBatch:
    done = [(node, running.hexdigest()) for node, running in done if running]
    return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])


def _hash_ends(ends: DataFrame) -> DataFrame:
    """For each node, a checksum of the ids of the conversations that end there, in order and joined by commas."""
    pieces = (ends.groupBy(F.col("node").cast("string").alias("node"), F.floor(F.col("conv_id") / IDS_IN_A_PIECE).alias("piece"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))
    return (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
            .mapInArrow(_hash_pieces, "node string, ends_sha256 string").withColumn("node", F.col("node").cast(NUMBER)))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings of conversations: a row for each distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text. ``conversations`` may name further
    conversations, which have no turns. A node's members are the conversations that begin with
    its turns; the root, of no turns, has all. Returns ``conv_id``, the smallest member, and
    ``depth``, which together name the node; ``parent_conv_id``; ``n_convs``; ``n_children``;
    ``n_leaves``, the childless nodes at or below it; ``saved_tokens``, the words at or below it that
    a model need not read again if members share their beginnings; and ``ends_sha256``, a
    checksum of the members that end here.

    Null roles and texts are empty. Turns without a conversation are left out. Repeated
    rows are turns of their own; see ``number_turns`` for ties. Extra columns are ignored. Without
    conversations there is no root either.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    ids = turns.select("conv_id").union(conversations.where("conv_id is not null").select("conv_id")) if conversations is not None else turns.select("conv_id")
    blocks = _blocks(turns, ids.distinct())
    nodes = written(_rolled_up(blocks, "min(conv_id) AS conv_id", "count(*) AS n_convs"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").fillna(0, ["n_children"]))

    # Each conversation is the smallest member from some depth on; the words before that are read for another one.
    own = written(nodes.groupBy("conv_id").agg(F.min("before").alias("skipped"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf")))
    whole = blocks.groupBy("conv_id").agg(F.sum("words").alias("words"), F.max_by(F.col("prior") + F.col("step"), "block").cast(NUMBER).alias("node"))
    whole = written(whole.join(own, "conv_id", "left").select(
        "conv_id", "node", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("skipped", "words").alias("skipped")))
    below = _rolled_up(blocks.join(whole.select("conv_id", "leaf", "skipped"), "conv_id"), "sum(leaf) AS n_leaves", "sum(skipped) AS all_skipped")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("all_skipped") - F.col("skipped") - (F.col("n_convs") - 1) * F.col("before")
    return (nodes.join(below.select("node", "n_leaves", "all_skipped"), "node").join(own.select("conv_id", "skipped"), "conv_id")
            .join(parents, "parent", "left").join(_hash_ends(whole), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
