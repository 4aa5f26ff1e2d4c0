"""Repeatable train/test splits and the key joins that go with them.

Splits are pure functions of a row key and a seed, so reruns, repartitioning and
added rows never move a key to the other side. Both hashes are MD5-based so
that any SQL engine with ``md5`` can recompute the same assignment.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT_BITS = 32                 # fraction split: first 8 hex digits of the hash
RANK_BITS = 60                 # exact split: first 15 hex digits, a non-negative BIGINT
RADIX_BITS = 16                # bucket width of one histogram pass of the exact split
EXACT_TAIL = 100_000           # rows left in the chosen bucket before a bounded top-k
COPY_CHUNK = 3_000             # copies of one key that stay together; a training partition holds no more rows


def _md5_prefix(text: Column, hex_digits: int) -> Column:
    return F.conv(F.substring(F.md5(text), 1, hex_digits), 16, 10).cast("long")


def fraction_hash(key: Column, seed: int) -> Column:
    """Uniform 32-bit integer from ``md5('<seed>:<key>')``."""
    return _md5_prefix(F.concat(F.lit(f"{seed}:"), key.cast("string")), UNIT_BITS // 4)


def split_fraction(df: DataFrame, key: str, fraction: float = 0.7, seed: int = 42,
                   out: str = "split") -> DataFrame:
    """Add ``out`` = 'train' with probability ``fraction`` per distinct key, else 'test'.

    Each key is assigned by a fixed function of the key and the seed, so rows
    sharing a key share a side and the assignment never depends on partitioning.
    """
    cut = int(fraction * (1 << UNIT_BITS))
    return df.withColumn(out, F.when(fraction_hash(F.col(key), seed) < cut, "train").otherwise("test"))


def assign_folds(df: DataFrame, key: str, folds: int, seed: int, out: str = "fold") -> DataFrame:
    """Add ``out``, a fold from 0 to ``folds`` - 1 for each distinct key, whatever the partitioning."""
    return df.withColumn(out, F.pmod(fraction_hash(F.col(key), seed), F.lit(folds)).cast("int"))


def number_copies(df: DataFrame, key: str, out: str = "_occ",
                  partitions: int | None = None) -> DataFrame:
    """Give the copies of each key the occurrence numbers 0 .. c-1.

    Rows that share a key are exact copies, so grouping by the whole row gives
    one row per key with its multiplicity; the aggregate keeps only a count,
    so it stays a hash aggregate with map-side combining, which absorbs a key
    holding a third of all rows. The copies are then generated again in
    chunks of ``COPY_CHUNK`` that are spread over the cluster before they are
    expanded, so no single task generates a hot key's copies. The row
    multiset is unchanged.

    With ``partitions`` the result also has a fixed layout: hash partitioned
    on (key, chunk) into that many partitions and sorted by (key, occurrence)
    within each, the same for any input partitioning, and balanced even when
    one key holds a third of the rows. Seeded model fits on it repeat exactly.
    """
    cols = df.columns
    once = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = once.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / COPY_CHUNK).cast("long"))))
    spread = (chunks.repartition(partitions, key, "_chunk") if partitions
              else chunks.repartition(key, "_chunk"))
    lo = F.col("_chunk") * COPY_CHUNK
    hi = F.least(F.col("_copies"), lo + COPY_CHUNK) - 1
    out_df = (spread.withColumn(out, F.explode(F.sequence(lo, hi)))
              .select(*[F.col(f"`{c}`") for c in cols], out))
    return out_df.sortWithinPartitions(key, out) if partitions else out_df


def exact_rank_hash(key: Column, occurrence: Column, seed: int) -> Column:
    """Uniform 60-bit integer from ``md5('<seed>:<key>:<occurrence>')``."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"), F.lit(":"), occurrence.cast("string"))
    return _md5_prefix(text, RANK_BITS // 4)


def _kth_smallest(ranked: DataFrame, k: int, key: str, occ: str) -> tuple[int, object, int]:
    """The k-th smallest (hash, key, occurrence) tuple, k >= 1, without a global sort.

    Radix selection: each pass counts rows per ``RADIX_BITS``-wide bucket of
    the hash within the bucket chosen so far (at most 2**RADIX_BITS counts come
    back), and narrows to the bucket holding the k-th row. Once the chosen
    bucket holds at most ``EXACT_TAIL`` rows, a bounded top-k finishes it.
    """
    shift, remaining, scope = RANK_BITS, k, ranked
    while True:
        shift = max(0, shift - RADIX_BITS)
        hist = (scope.groupBy(F.shiftright("_h", shift).alias("b")).count()
                .orderBy("b").collect())
        for row in hist:
            if row["count"] >= remaining:
                break
            remaining -= row["count"]
        scope = scope.where(F.shiftright("_h", shift) == row["b"])
        if row["count"] <= EXACT_TAIL or shift == 0:
            tail = (scope.orderBy("_h", key, occ).limit(remaining)
                    .orderBy(F.col("_h").desc(), F.col(key).desc(), F.col(occ).desc()).first())
            return tail["_h"], tail[key], tail[occ]


def exact_share(n: int, fraction: float) -> int:
    """floor(fraction * n) in exact arithmetic on the decimal value of ``fraction``."""
    return math.floor(Fraction(str(fraction)) * n)


def split_exact(df: DataFrame, key: str, fraction: float = 0.8, seed: int = 123,
                out: str = "split", occ: str = "_occ") -> DataFrame:
    """Send exactly floor(fraction * n) of the n rows to 'train', uniformly.

    Every row occurrence gets a seeded hash of (key, occurrence number); the
    k = floor(fraction * n) smallest (hash, key, occurrence) tuples form the
    training set. Every subset of size k is equally likely under the hash, and
    the draw repeats exactly across runs and partitionings. Copies of a key may
    fall on different sides. The input must carry occurrence numbers (see
    ``number_copies``); the caller should persist it, since the selection
    passes read it several times.
    """
    ranked = df.withColumn("_h", exact_rank_hash(F.col(key), F.col(occ), seed))
    n = ranked.count()
    k = exact_share(n, fraction)
    if k <= 0:
        return ranked.withColumn(out, F.lit("test")).drop("_h")
    if k >= n:
        return ranked.withColumn(out, F.lit("train")).drop("_h")
    h, kv, ov = _kth_smallest(ranked, k, key, occ)
    h_col, k_col, o_col = F.col("_h"), F.col(key), F.col(occ)
    inside = (h_col < h) | ((h_col == h) & ((k_col < F.lit(kv)) | ((k_col == F.lit(kv)) & (o_col <= ov))))
    return ranked.withColumn(out, F.when(inside, "train").otherwise("test")).drop("_h")


def check_same_schema(train: DataFrame, test: DataFrame) -> None:
    """Fail with the first difference unless names and types agree, in order."""
    a, b = train.schema.fields, test.schema.fields
    for i, (fa, fb) in enumerate(zip(a, b)):
        if fa.name != fb.name or fa.dataType != fb.dataType:
            raise ValueError(f"schemas differ at column {i}: train has {fa.name} "
                             f"{fa.dataType.simpleString()}, test has {fb.name} "
                             f"{fb.dataType.simpleString()}")
    if len(a) != len(b):
        longer, n = ("train", len(a)) if len(a) > len(b) else ("test", len(b))
        extra = (a if len(a) > len(b) else b)[min(len(a), len(b))].name
        raise ValueError(f"schemas differ: {longer} has {n} columns, first extra is {extra}")


def split_predefined(train: DataFrame, test: DataFrame, out: str = "split") -> DataFrame:
    """Union two supplied files as train and test, after checking their schemas agree."""
    check_same_schema(train, test)
    return (train.withColumn(out, F.lit("train"))
            .unionByName(test.withColumn(out, F.lit("test"))))


def holdout_complement(df: DataFrame, train_keys: DataFrame, key: str) -> DataFrame:
    """Every row of ``df`` whose key is not a training key, copies kept."""
    return df.join(train_keys.select(key).distinct(), key, "left_anti")


def attach_labels(predictions: DataFrame, labels: DataFrame, on: list[str] | str) -> DataFrame:
    """Pair predictions with held-out labels by key, never by row order."""
    return predictions.join(labels, on, "inner")
