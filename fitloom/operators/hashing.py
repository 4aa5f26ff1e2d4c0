"""Features of fixed width from text columns with any number of levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.cleaning import quote


def hashed_features(df: DataFrame, columns: list[str], width: int = 1_024) -> DataFrame:
    """Add ``slots`` and ``weights``: a sparse vector of ``width`` slots that stands for the texts of a row.

    Each text adds 1 or -1 to one slot; slot and sign come from a hash of column name and
    text. Texts that share a slot by chance cancel out on average, so products
    of two rows stay right in the mean. There is nothing to fit, save or send to the
    driver, and texts never seen before are encoded like others. A null adds nothing; slots
    are in ascending order, and one whose texts cancel out stays with weight 0.
    """
    terms = df.withColumn("_terms", F.array_compact(F.array(*[_term(c, width) for c in columns])))
    slots = terms.withColumn("slots", F.array_sort(F.array_distinct(F.col("_terms.slot"))))
    weight = lambda slot: F.aggregate("_terms", F.lit(0), lambda sum_, term: sum_ + F.when(term["slot"] == slot, term["sign"]).otherwise(0))
    return slots.withColumn("weights", F.transform("slots", weight)).drop("_terms")


def _term(column: str, width: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{column}="), F.col(quote(column))).cast("binary"))
    number = lambda start, length: F.conv(F.substring(digest, start, length), 16, 10).cast("long")
    return F.when(F.col(quote(column)).isNotNull(), F.struct(
        (number(1, 8) % width).cast("int").alias("slot"), (1 - 2 * (number(9, 1) % 2)).cast("int").alias("sign")))
