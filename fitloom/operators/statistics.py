"""Statistics that compare tables or groups: drift of columns, gaps filled by group, rates by group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.cleaning import quote
from fitloom.operators.running import add_totals_before
from fitloom.operators.splits import assign_folds


def _present(name: str, kind: str):
    """The column's value, null if it is NaN."""
    c = F.col(quote(name))
    return F.when(~F.isnan(c), c) if kind in ("double", "float") else c


def column_drift(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """How differently each number column is distributed in two tables: (column, train_missing, test_missing, distance).

    ``distance`` is the largest difference, over all values, between the shares of present
    values up to that value; 0 for equal distributions, 1 for ones that don't overlap. Rows
    are counted per distinct value first, and the counts added up in order across the cluster,
    so the result is exact and no column is sorted in one task.
    """
    def long(table: DataFrame, side: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column"), (_present(c, kind).cast("double") + F.lit(0.0)).alias("value"))
                          for c, kind in table.select(*map(quote, columns)).dtypes])
        return (table.select(F.inline(cells)).groupBy("column", "value").agg(F.count("*").alias("n"))
                .select("column", "value", *[(F.col("n") if s == side else F.lit(0)).alias(s) for s in ("train", "test")]))

    counts = long(train, "train").union(long(test, "test")).groupBy("column", "value").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    totals = {f"{s}_before": F.when(F.col("value").isNotNull(), F.col(s)).otherwise(0) for s in ("train", "test")}
    placed = add_totals_before(counts, ["column"], ["value"], totals)
    known = F.col("value").isNotNull()
    sides = placed.groupBy("column").agg(*[F.sum(s).alias(f"{s}_all") for s in ("train", "test")],
                                         *[F.sum(F.when(known, F.col(s)).otherwise(0)).alias(f"{s}_present") for s in ("train", "test")])
    share = lambda s: F.try_divide(F.col(f"{s}_before") + F.col(s), F.col(f"{s}_present"))
    distances = (placed.where(known).join(F.broadcast(sides), "column")  # a row for each column of the tables
                 .groupBy("column").agg(F.max(F.abs(share("train") - share("test"))).alias("distance")))
    names = train.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    missing = [F.try_divide(F.col(f"{s}_all") - F.col(f"{s}_present"), F.col(f"{s}_all")).alias(f"{s}_missing") for s in ("train", "test")]
    return names.join(sides, "column", "left").join(distances, "column", "left").select("column", *missing, "distance")


def fill_gaps(table: DataFrame, group: str, numbers: list[str], texts: list[str]) -> DataFrame:
    """Fill missing values from the other rows of the same group, else from the whole table.

    A number becomes the median, a text the most frequent one (of equals the smallest).
    Present values stay. ``filled`` lists the columns that were given a value, in table
    order. A column without any value stays null.
    """
    kinds = dict(table.dtypes)
    given = {c: _present(c, kinds[c]) for c in [*numbers, *texts]}
    usual = [F.median(given[c]).alias(f"_usual_{c}") for c in numbers] + [F.mode(given[c], True).alias(f"_usual_{c}") for c in texts]
    everyone = table.agg(*usual).first()
    groups = table.groupBy(F.col(quote(group)).alias("_group")).agg(*usual)
    joined = table.join(groups, F.col(quote(group)).eqNullSafe(F.col("_group")), "left")
    value = {c: F.coalesce(given[c].cast("double") if c in numbers else given[c], F.col(f"_usual_{c}"), F.lit(everyone[f"_usual_{c}"])) for c in given}
    filled = F.array_compact(F.array(*[F.when(given[c].isNull() & value[c].isNotNull(), F.lit(c)) for c in table.columns if c in given]))
    return joined.select(*[value[c].cast("double" if c in numbers else "string").alias(c) if c in given else F.col(quote(c)) for c in table.columns],
                         filled.alias("filled"))


def fold_rates(rows: DataFrame, key: str, group: str, label: str, labels: list[str], folds: int = 5, weight: float = 20.0,
               seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Describe each row's group by how often it has each label, without the row's own fold.

    Each distinct key belongs to one fold. A rate is the label's count in the group over the
    other folds, drawn towards its share in all their rows as if ``weight`` more rows had that
    share. Returns the rows as (key, ``fold``, ``rates`` in the order of ``labels``), and the
    rates over all rows, one row for each group, to encode later rows; the group null there
    has the shares for a group not seen.
    """
    dealt = assign_folds(rows.select(key, group, label), key, folds, seed)
    each = dealt.groupBy(group, "fold").agg(*[F.count_if(F.col(label) == v).alias(f"n{i}") for i, v in enumerate(labels)])
    names = [f"n{i}" for i in range(len(labels))]
    total = lambda *by: {n: F.sum(n).over(Window.partitionBy(*by)) for n in names}
    shares = each.groupBy("fold").agg(*[F.sum(n).alias(n) for n in names]).collect()  # a row for each fold
    all_counts = [sum(r[n] for r in shares) for n in names]

    def rates(counts: list, shares_of: list[int]):
        rows_of = sum(shares_of)
        if not rows_of:
            return F.lit(None).cast("array<double>")
        n = sum(counts[1:], counts[0])
        return F.array(*[(c + F.lit(weight * s / rows_of)) / (n + F.lit(weight)) for c, s in zip(counts, shares_of, strict=True)])

    others = each.select(group, "fold", *[(v - F.col(n)).alias(n) for n, v in total(group).items()])
    by_fold = F.lit(None).cast("array<double>")
    for r in shares:
        by_fold = F.when(F.col("fold") == r.fold, rates([F.col(n) for n in names], [a - r[n] for a, n in zip(all_counts, names)])).otherwise(by_fold)
    encoded = dealt.join(others.select(group, "fold", by_fold.alias("rates")), [group, "fold"]).select(key, "fold", "rates")
    overall = each.groupBy(group).agg(*[F.sum(n).alias(n) for n in names]).select(group, rates([F.col(n) for n in names], all_counts).alias("rates"))
    unseen = rows.sparkSession.range(1).select(F.lit(None).cast(dict(rows.dtypes)[group]).alias(group), rates([F.lit(0) for _ in names], all_counts).alias("rates"))
    return encoded, overall.union(unseen)
