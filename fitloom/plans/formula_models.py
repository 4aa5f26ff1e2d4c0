"""Fit one model from a formula and save it whole, to predict raw tables later."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.columns import drop_missing
from fitloom.operators.estimators import CLASSIFIERS
from fitloom.plans.experiments import TARGET, fit_formula_models, training_rows
from fitloom.sources.models import save_pipeline


def fit_formula_model(table: DataFrame, key: str, formula: str, model: str, settings: dict, path: str) -> str:
    """Fit ``model`` on every complete row of ``table``, save it with its encoders to ``path`` and return the path.

    ``formula`` is 'target ~ .' for all other columns but the key, or names terms, as in
    'target ~ a + b'. ``settings`` go to the estimator over its preset. The saved pipeline adds
    ``predicted`` to any table that has the terms: null where one of them is missing.
    """
    target, terms = (side.strip() for side in formula.split("~"))
    named = [c for c in table.columns if c not in (key, target)] if terms == "." else [t.strip() for t in terms.split("+")]
    usable = drop_missing(table.select(key, target, *named), [target, *named]).withColumnRenamed(target, TARGET)
    train = training_rows(usable, key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = fit_formula_models(train, named, model in CLASSIFIERS, (model,), {model: settings})
    finally:
        train.unpersist()
    return save_pipeline(found.models[model].pipeline, path)
