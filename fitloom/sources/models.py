"""Saving and loading fitted pipelines with Spark ML persistence.

A saved pipeline holds every stage needed to score raw rows: repair, encoders,
model and decoder. Saving never replaces an existing folder unless asked.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from fitloom.sources.storage import path_exists


def save_pipeline(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save ``model`` to ``path``; an existing path fails unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline, failing clearly when the folder is missing or incomplete."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no saved pipeline at {path}")
    for part in ("metadata", "stages"):
        if not path_exists(spark, f"{path.rstrip('/')}/{part}"):
            raise FileNotFoundError(f"saved pipeline at {path} is incomplete: {part}/ is missing")
    try:
        return PipelineModel.load(path)
    except Exception as exc:  # surface which folder failed, keep the cause
        raise RuntimeError(f"saved pipeline at {path} could not be loaded: {exc}") from exc
