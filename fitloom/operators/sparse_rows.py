"""Training rows taken apart into the values that are not zero, for fits in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_parts(df: DataFrame, features: str, label: str) -> DataFrame:
    """Each row's ``label``, and ``indices`` (null where all values are given) and ``values`` of its vector."""
    vector = F.unwrap_udt(features)
    return df.select(F.col(label).cast("double").alias("label"), vector["indices"].alias("indices"), vector["values"].alias("values"))


def tables(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in tables of ``rows`` rows; the last may have fewer."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        while held.num_rows >= rows:
            yield held.slice(0, rows).combine_chunks().to_batches()[0]
            held = held.slice(rows)
    if held is not None and held.num_rows:
        yield held.combine_chunks().to_batches()[0]


def filled_values(table: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, features and values of all that is not zero in a table of ``vector_parts``; rows ascend."""
    lengths = table["values"].value_lengths().to_numpy(zero_copy_only=False)
    values = table["values"].flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(table.num_rows), lengths)
    features = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    features[np.repeat(table["indices"].is_valid().to_numpy(zero_copy_only=False), lengths)] = table["indices"].flatten()
    filled = values != 0
    return rows[filled], features[filled], values[filled]
