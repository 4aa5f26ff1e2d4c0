"""Spark ML estimators and the two hyperparameter presets.

``pipeline`` holds the settings of the batch jobs that encode with indexers and
an assembler; ``formula`` holds those of the jobs that encode with a formula.
Every estimator reads ``_features`` and ``_label`` and writes ``_prediction``,
so models can be swapped without renaming columns. Seeds are always fixed.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.regression import (DecisionTreeRegressor, GeneralizedLinearRegression,
                                   LinearRegression)

from fitloom.operators.forest import Forest
from fitloom.operators.perceptron import Perceptron

FEATURES, LABEL, PREDICTION = "_features", "_label", "_prediction"
RAW, PROBABILITY = "_raw", "_probability"
SEED = 42

PRESETS: dict[str, dict[str, dict]] = {
    "pipeline": {
        "logistic_regression": dict(maxIter=10, regParam=0.3, elasticNetParam=0.8),
        "linear_svm": dict(maxIter=10, regParam=0.1),
        "random_forest": dict(numTrees=10),
        "mlp": dict(maxIter=100, blockSize=128),
        "elastic_net": dict(maxIter=15, regParam=0.3, elasticNetParam=0.8),
        "least_squares": dict(regParam=0.0),
        "gaussian_glm": dict(),
        "regression_tree": dict(),
    },
    "formula": {
        "logistic_regression": dict(maxIter=15, regParam=0.3, elasticNetParam=0.8),
        "linear_svm": dict(maxIter=15, regParam=0.3),
        "random_forest": dict(numTrees=10),
        "mlp": dict(maxIter=100, blockSize=128),
        "elastic_net": dict(maxIter=15, regParam=0.3, elasticNetParam=0.8),
        "least_squares": dict(regParam=0.0),
        "gaussian_glm": dict(),
        "regression_tree": dict(),
    },
}

CLASSIFIERS = ("logistic_regression", "linear_svm", "random_forest", "mlp")
REGRESSORS = ("elastic_net", "least_squares", "gaussian_glm", "regression_tree")

# Folder suffix of a saved pipeline, by model.
ALGORITHM_CODES = {"random_forest": "RF", "mlp": "MLP", "regression_tree": "DT",
                   "elastic_net": "LR", "least_squares": "LS", "gaussian_glm": "GLM",
                   "logistic_regression": "LOGIT", "linear_svm": "SVM"}


def build_estimator(model: str, preset: str = "pipeline", *, num_features: int | None = None,
                    num_classes: int | None = None, **overrides) -> Estimator:
    """An unfitted estimator for ``model`` with the preset's settings.

    The perceptron needs ``num_features`` and ``num_classes`` to size its layers
    [features, 100, 100, classes]; inputs are left unscaled.
    """
    params = {**PRESETS[preset][model], **overrides}
    io = dict(featuresCol=FEATURES, labelCol=LABEL, predictionCol=PREDICTION)
    if model == "logistic_regression":
        return LogisticRegression(**io, rawPredictionCol=RAW, probabilityCol=PROBABILITY,
                                  family="binomial", threshold=0.5, standardization=True,
                                  fitIntercept=True, tol=1e-6, **params)
    if model == "linear_svm":
        return LinearSVC(**io, rawPredictionCol=RAW, threshold=0.0, standardization=True,
                         fitIntercept=True, **params)
    if model == "random_forest":
        return Forest(**io, rawPredictionCol=RAW, probabilityCol=PROBABILITY,
                      impurity="gini", bootstrap=True, featureSubsetStrategy="auto",
                      seed=SEED, **{"maxDepth": 5, "maxBins": 32, **params})
    if model == "mlp":
        if not num_features or not num_classes:
            raise ValueError("the perceptron needs num_features and num_classes")
        layers = params.pop("layers", [num_features, 100, 100, num_classes])
        return Perceptron(**io, rawPredictionCol=RAW, probabilityCol=PROBABILITY, layers=layers,
                          solver="l-bfgs", tol=1e-6, seed=SEED, **params)
    if model in ("elastic_net", "least_squares"):
        solver = "normal" if params.get("regParam", 0.0) == 0.0 else "auto"
        return LinearRegression(**io, standardization=True, fitIntercept=True,
                                solver=solver, loss="squaredError", **params)
    if model == "gaussian_glm":
        return GeneralizedLinearRegression(**io, family="gaussian", link="identity",
                                           fitIntercept=True, **params)
    if model == "regression_tree":
        return DecisionTreeRegressor(**io, minInstancesPerNode=1, impurity="variance", seed=SEED,
                                     **{"maxDepth": 5, "maxBins": 32, **params})
    raise KeyError(f"unknown model {model!r}")
