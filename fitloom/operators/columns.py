"""Projections, filters and whole-table column statistics.

All statistics over many columns are computed in a single ``agg`` so the table
is scanned once with partial aggregation, whatever its width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitloom.functions.cleaning import is_missing


def select_by_position(df: DataFrame, start: int | None = None, stop: int | None = None,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep ``keep`` columns, then the columns in ``df.columns[start:stop]`` of the rest.

    Positions are counted after setting the ``keep`` columns (such as a row key)
    aside, with Python slice semantics, so ``stop=-5`` means "all but the last
    five". The choice depends on column positions only.
    """
    rest = [c for c in df.columns if c not in keep]
    chosen = rest[start:stop]
    return df.select(*[F.col(f"`{c}`") for c in (*keep, *chosen)])


def drop_by_name(df: DataFrame, name: str) -> DataFrame:
    """Drop column ``name`` (exact match); an absent name is an error."""
    if name not in df.columns:
        raise ValueError(f"column {name!r} is not in the table; columns: {df.columns}")
    return df.drop(F.col(f"`{name}`"))


def drop_by_position(df: DataFrame, first: int, last: int) -> DataFrame:
    """Drop the columns at 1-based, inclusive positions ``first`` .. ``last``."""
    n = len(df.columns)
    if not 1 <= first <= last <= n:
        raise ValueError(f"position range {first}..{last} is outside 1..{n}")
    doomed = set(range(first - 1, last))
    return df.select(*[F.col(f"`{c}`") for i, c in enumerate(df.columns) if i not in doomed])


def drop_missing(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows that are null, or NaN for floating columns, in ``subset`` only."""
    types = dict(df.dtypes)
    cond = None
    for c in subset:
        miss = is_missing(c, types[c])
        cond = miss if cond is None else (cond | miss)
    return df if cond is None else df.where(~cond)


def column_roles(df: DataFrame, label: str, key: str) -> list[tuple[str, int, str]]:
    """Role of every column from the schema alone: numeric, categorical or excluded.

    The label and the key are excluded; so are timestamps, dates and any type
    that is neither numeric nor text. Every numeric type counts as numeric.
    """
    roles = []
    for pos, f in enumerate(df.schema.fields):
        if f.name in (label, key):
            role = "excluded"
        elif isinstance(f.dataType, T.NumericType):
            role = "numeric"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            role = "excluded"
        roles.append((f.name, pos, role))
    return roles


def column_roles_frame(spark: SparkSession, df: DataFrame, label: str, key: str) -> DataFrame:
    """``column_roles`` as a DataFrame (column, position, role)."""
    return spark.createDataFrame(column_roles(df, label, key),
                                 "column string, position int, role string")


def constant_columns(df: DataFrame, protect: tuple[str, ...] = ()) -> dict[str, bool]:
    """Map each unprotected column to whether it carries information.

    A column is constant when it holds at most one distinct non-null value over
    all rows; an all-null column is constant. One aggregate of ``min`` and
    ``max`` per column decides it for every type at once; the result is two
    values per column, independent of row order and repeated rows.
    """
    cols = [c for c in df.columns if c not in protect]
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(F.col(f"`{c}`")).alias(f"lo{i}"), F.max(F.col(f"`{c}`")).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    kept = {}
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        same = lo is None or lo == hi or (lo != lo and hi != hi)  # NaN equals NaN here
        kept[c] = not same
    return kept


def drop_constant_columns(df: DataFrame, protect: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, bool]]:
    """Drop the constant columns (see ``constant_columns``); protected ones stay."""
    kept = constant_columns(df, protect)
    doomed = [c for c, k in kept.items() if not k]
    return df.drop(*doomed), kept


def column_stddev(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Sample standard deviation of every column in one pass: (column, stddev).

    Nulls are skipped; fewer than two values give null; a constant column gives 0.
    """
    cols = [c for c in df.columns if c not in exclude]
    wide = df.agg(*[F.stddev_samp(F.col(f"`{c}`").cast("double")).alias(f"s{i}")
                    for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"s{i}").alias("stddev"))
                      for i, c in enumerate(cols)])
    return wide.select(F.inline(pairs))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: (table_name, rows), every repeated row counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in no defined order; the scan stops once it has them."""
    return df.limit(n)
