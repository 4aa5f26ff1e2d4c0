"""A manifest of a data set as a Merkle tree: one root that vouches for every document.

Each document's digest is a leaf. Eight nodes in a row become the digest of their
digests, until one is left for each language, and the languages' nodes become one root
in the same way. A document is proven by the digests of its siblings on the way up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from fitloom.llm.grouping import written
from fitloom.operators.running import add_totals_before

FANOUT = 8
BLOCK_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_STEPS = "array<struct<before:string,after:string>>"


def row_digest(fields: tuple[str, ...]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike."""
    texts = [F.col(c).cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _nested(nodes: DataFrame) -> DataFrame:
    """One row for each block of nodes: its digest, and below it the nodes as structs within structs.

    A node's rank is written in digits. They are grouped away from the last to the first,
    within the block and so without another shuffle. A node that is alone on its level
    already is the top and stays as it is.
    """
    digits = [f"digit{level}" for level in reversed(range(BLOCK_LEVELS))]
    block = F.floor(F.col("rank") / FANOUT ** BLOCK_LEVELS).cast("long")
    rows = nodes.select("group", block.alias("block"), "digest", "content", *[
        F.floor(F.col("rank") / FANOUT ** level % FANOUT).cast("int").alias(f"digit{level}") for level in range(BLOCK_LEVELS)])
    rows, left = rows.repartition("group", "block"), ["block", *digits]
    while len(left) > 1:
        digit = left.pop()
        rows = rows.groupBy("group", *left).agg(F.sort_array(F.collect_list(F.struct(
            F.col(digit).alias("digit"), "digest", "content"))).alias("content"))
        first_run = reduce(Column.__and__, [F.col(c) == 0 for c in left])
        joined = F.sha2(F.array_join("content.digest", ""), 256)
        rows = rows.withColumn("digest", F.when(first_run & (F.size("content") == 1), F.col("content")[0]["digest"]).otherwise(joined))
    return rows


def _unnested(blocks: DataFrame) -> DataFrame:
    """Every node of the blocks again, with the siblings of each level put before the path above."""
    rows = blocks.withColumnRenamed("block", "at")
    for _ in range(BLOCK_LEVELS):
        digests = F.col("content.digest")
        alone = (F.size("content") == 1) & (F.col("at") == 0)
        steps = lambda i: F.when(alone, F.array().cast(NO_STEPS)).otherwise(F.array(F.struct(
            F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
            F.array_join(F.slice(digests, i + 2, F.lit(FANOUT)), "").alias("after"))))
        placed = F.transform("content", lambda node, i: F.struct(node.alias("node"), steps(i).alias("steps")))
        rows = (rows.select("at", "path", "subroot", "root", F.explode(placed).alias("one"))
                .select((F.col("at") * FANOUT + F.col("one.node.digit")).alias("at"), F.col("one.node.content").alias("content"),
                        F.concat("one.steps", "path").alias("path"), "subroot", "root"))
    return rows.select("content", "path", "subroot", "root")


def _climbed(nodes: DataFrame, merge: bool) -> DataFrame:
    """The path from each node to the root: its ``content``, the siblings of every level, subroot and root.

    Blocks of 4,096 nodes are nested on their own. Their tops are the nodes of the next
    turn, so the turns grow with the logarithm of the table. ``merge`` makes one root of
    all groups' tops. What lies above a block comes back to it in a grouping, not a join.
    """
    blocks = written(_nested(nodes))
    top = F.struct("group", "block", F.col("digest").alias("subroot"))
    if blocks.agg(F.max("block")).first()[0]:
        above = _climbed(blocks.select("group", F.col("block").alias("rank"), "digest", top.alias("content")), merge)
    elif merge:
        tops = add_totals_before(blocks.select("group", "digest", top.alias("content")), [], ["group"], {"rank": F.lit(1)})
        above = (_climbed(tops.withColumn("group", F.lit(None).cast("string")), False)
                 .withColumn("subroot", F.col("content.subroot")))
    else:
        return _unnested(blocks.select("block", "content", F.array().cast(NO_STEPS).alias("path"),
                                       F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")))
    above = above.select("content.group", "content.block", "path", "subroot", "root")
    met = blocks.select("group", "block", "content").unionByName(above, allowMissingColumns=True).groupBy("group", "block")
    return _unnested(met.agg(*[F.any_value(c, True).alias(c) for c in ("content", "path", "subroot", "root")]))


def prove_documents(documents: DataFrame, received: DataFrame | None = None, key: str = "doc_id", group: str = "lang",
                    fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """The manifest entry of every document, and whether a received copy agrees with it.

    Within each ``group`` leaves lie in the order of ``key``, groups in the order of
    their bytes, null first. Returns ``key``, ``leaf``, ``subroot``, ``root``, ``path`` (for
    each level from the leaf up, the siblings' digests ``before`` and ``after``),
    ``folded_root`` and ``verified``. ``received`` is the data set as it arrived somewhere: each
    of its documents is folded with the siblings of the original, and the result must be
    the root. Without it, documents are checked against themselves. A document that has
    not arrived has no ``folded_root`` and is not verified.

    Null and empty values differ. Repeated rows are leaves of their own; if received
    rows share a key, the one with the smallest digest counts. Extra columns are ignored, and
    an empty table has an empty manifest.
    """
    leaves = documents.select(F.col(key).alias("id"), F.col(group).cast("string").alias("group"), row_digest(fields).alias("digest"))
    if received is None:
        leaves = leaves.withColumn("now", F.col("digest"))
    else:
        arrived = received.groupBy(F.col(key).alias("_id")).agg(F.min(row_digest(fields)).alias("now"))
        leaves = leaves.join(arrived, F.col("id").eqNullSafe(F.col("_id")), "left").drop("_id")
    ranked = add_totals_before(leaves, ["group"], ["id", "digest"], {"rank": F.lit(1)})
    proofs = _climbed(ranked.select("group", "rank", "digest", F.struct("id", "digest", "now").alias("content")), True)
    folded = F.aggregate("path", F.col("content.now"), lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))
    return (proofs.withColumn("folded_root", folded)
            .select(F.col("content.id").alias(key), F.col("content.digest").alias("leaf"), "subroot", "root", "path",
                    "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))


def path_digest() -> Column:
    """SHA-256 of all siblings' digests on a document's path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform("path", lambda step: F.concat(step.before, step.after)), ""), 256)
