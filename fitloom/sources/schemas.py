"""Declared schemas of the seven learning tables.

Reading with a declared schema skips inference and makes a drifted file fail at
the scan instead of producing silently different types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SETTINGS = ("tile_m", "tile_n", "tile_k", "threads_m", "threads_n", "load_m",
             "load_n", "unroll_k", "vector_m", "vector_n", "stride_m", "stride_n",
             "cache_a", "cache_b")


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


def _positional(prefix: str, count: int, dtype: T.DataType, start: int = 0):
    return [(f"{prefix}{i}", dtype) for i in range(start, start + count)]


LONG, INT, DOUBLE, STRING, TS = (T.LongType(), T.IntegerType(), T.DoubleType(),
                                 T.StringType(), T.TimestampType())

WEARABLE_READINGS = _fields(
    ("reading_id", LONG), ("user", STRING), ("gender", STRING), ("age", INT),
    ("how_tall_in_meters", STRING), ("weight", INT), ("body_mass_index", STRING),
    *[(f"{axis}{i}", INT) for i in range(1, 5) for axis in "xyz" if (axis, i) != ("z", 4)],
    ("z4", STRING), ("class", STRING), ("recorded_at", TS))

COLLIDER_EVENTS = _fields(("event_id", LONG), *_positional("_c", 29, DOUBLE))

MASS_EVENTS = _fields(("event_id", LONG), ("label", DOUBLE),
                      *_positional("f", 27, DOUBLE), ("mass", DOUBLE))

TERRAIN_CELLS = _fields(("cell_id", LONG), *_positional("_c", 55, INT))

KERNEL_RUNS = _fields(("config_id", LONG), *[(s, INT) for s in _SETTINGS],
                      *[(f"run{i}_ms", DOUBLE) for i in range(1, 5)])

SONG_FEATURES = _fields(("song_id", LONG), ("_c0", INT), *_positional("_c", 90, DOUBLE, 1))

SCHEMAS: dict[str, T.StructType] = {
    "wearable_readings": WEARABLE_READINGS,
    "collider_events": COLLIDER_EVENTS,
    "mass_train": MASS_EVENTS,
    "mass_test": MASS_EVENTS,
    "terrain_cells": TERRAIN_CELLS,
    "kernel_runs": KERNEL_RUNS,
    "song_features": SONG_FEATURES,
}

KERNEL_SETTINGS = _SETTINGS
KERNEL_RUN_COLUMNS = tuple(f"run{i}_ms" for i in range(1, 5))


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the learning tables with its declared schema (no inference)."""
    if name not in SCHEMAS:
        raise KeyError(f"no declared schema for table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
