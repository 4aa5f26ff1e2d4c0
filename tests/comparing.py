"""Compare a DataFrame with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("wearable_readings", "collider_events", "mass_train", "mass_test",
          "terrain_cells", "kernel_runs", "song_features")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def rows_multiset(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    """The DataFrame holds the same multiset of rows as ``sql`` over the tables."""
    got = rows_multiset(df.collect())
    want = rows_multiset(duck(tables_dir).sql(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
