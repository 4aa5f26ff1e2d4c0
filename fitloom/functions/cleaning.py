"""Text repair and row arithmetic as Spark SQL expressions.

The expressions are written once as SQL text so that the same repair runs in a
DataFrame projection and inside a saved ``SQLTransformer`` stage of a fitted
pipeline, where a scoring job replays it on raw rows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Space, tab, line feed, vertical tab, form feed and carriage return, as escapes of Spark SQL.
WHITE_SPACE = r" \u0009\u000A\u000B\u000C\u000D"


def quote(name: str) -> str:
    """Quote a column name for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


def decimal_comma_sql(name: str) -> str:
    """SQL: every ',' of a text column becomes '.', nothing else changes."""
    return f"replace({quote(name)}, ',', '.')"


def parse_double_sql(text_sql: str) -> str:
    """SQL: read trimmed text as DOUBLE; null for anything that is not a number.

    'NaN' gives NaN and '[+-]Infinity' gives an infinity. The pattern guards the
    cast, so the job never fails on a bad value even with ANSI mode on, and
    forms Java would accept but are not numbers (such as '1d') give null.
    """
    t = f"trim(BOTH '{WHITE_SPACE}' FROM {text_sql})"
    return (f"CASE WHEN regexp_like({t}, '{NUMBER_PATTERN}') THEN CAST({t} AS DOUBLE) "
            f"WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
            f"WHEN {t} IN ('Infinity', '+Infinity') THEN CAST('Infinity' AS DOUBLE) "
            f"WHEN {t} = '-Infinity' THEN CAST('-Infinity' AS DOUBLE) END")


def repair_number_sql(name: str) -> str:
    """SQL: decimal-comma repair followed by the guarded parse."""
    return parse_double_sql(decimal_comma_sql(name))


def decimal_comma(name: str) -> Column:
    """Column: ``name`` with every comma replaced by a point."""
    return F.expr(decimal_comma_sql(name))


def parse_double(col_name: str) -> Column:
    """Column: text column ``col_name`` read as a double, null when malformed."""
    return F.expr(parse_double_sql(quote(col_name)))


def repair_number(name: str) -> Column:
    """Column: comma-to-point repair, then the guarded parse."""
    return F.expr(repair_number_sql(name))


def row_mean(*names: str) -> Column:
    """Column: arithmetic mean of the named columns; null if any of them is null."""
    if not names:
        raise ValueError("row_mean needs at least one column")
    return reduce(add, [F.col(n).cast("double") for n in names]) / F.lit(float(len(names)))


def is_missing(name: str, dtype: str) -> Column:
    """Column: true when the value is null, or NaN for floating types."""
    c = F.col(name)
    if dtype in ("double", "float"):
        return F.nanvl(c, F.lit(None).cast(dtype)).isNull()  # names the column once: a filter works it out anew each time
    return c.isNull()
