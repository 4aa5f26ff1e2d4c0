"""Evaluation metrics as aggregate expressions.

Each function returns an aggregate ``Column`` so several metrics, for several
splits, come out of one ``groupBy(...).agg(...)`` pass with partial
aggregation, instead of one job per metric and split. Degenerate inputs give
null rather than an error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def auc_hard(label: str, prediction: str, positive: float = 1.0) -> Column:
    """Area under ROC of hard 0/1 predictions: (TPR + TNR) / 2.

    Null when the rows lack either class. This equals the ROC area of the hard
    predictions taken as scores.
    """
    y, p = F.col(label), F.col(prediction)
    pos, neg = _count_if(y == positive), _count_if(y != positive)
    tp = _count_if((y == positive) & (p == positive))
    tn = _count_if((y != positive) & (p != positive))
    return F.when((pos > 0) & (neg > 0), (tp / pos + tn / neg) / 2.0)


def accuracy(label: str, prediction: str) -> Column:
    """Share of rows whose prediction equals the label; null on no rows."""
    hits = F.sum(F.when(F.col(label) == F.col(prediction), 1.0).otherwise(0.0))
    return F.try_divide(hits, F.count(F.lit(1)).cast("double"))


def error_rate(label: str, prediction: str) -> Column:
    """One minus accuracy: the share of rows whose prediction differs."""
    return F.lit(1.0) - accuracy(label, prediction)


def rmse(label: str, prediction: str) -> Column:
    """Root mean squared error; null on no rows."""
    d = F.col(label).cast("double") - F.col(prediction).cast("double")
    return F.sqrt(F.avg(d * d))


def r2(label: str, prediction: str) -> Column:
    """1 - SSE / SST around the rows' mean label; can be negative; null if SST is 0."""
    y = F.col(label).cast("double")
    d = y - F.col(prediction).cast("double")
    sst = F.var_pop(y)
    return F.when(sst > 0, F.lit(1.0) - F.avg(d * d) / sst)


def squared_correlation(label: str, prediction: str) -> Column:
    """Squared Pearson correlation (population moments); null if either side is constant."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    vy, vp = F.var_pop(y), F.var_pop(p)
    c = F.covar_pop(p, y)
    return F.when((vy > 0) & (vp > 0), (c * c) / (vp * vy))


def auc_scores(df: DataFrame, label: str, score: str, positive: float = 1.0) -> float | None:
    """Exact area under ROC of continuous scores; None when a class is absent.

    The probability that a random positive outscores a random negative, ties
    counting one half, over every pair. Spark ML's evaluator with ``numBins=0``
    computes it exactly without pairing rows: scores collapse to one record per
    distinct value (map-side combine), the distinct values are range-sorted
    across the cluster, and the trapezoid over the resulting curve points
    equals the tie-aware pair count. The class counts are checked first in one
    aggregate, because the evaluator reports 0 or 1 for a single class.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    y, s = F.col(label), F.col(score).cast("double")
    # -0.0 and 0.0 are one score: the evaluator groups raw doubles, which would split them.
    s = F.when(s == 0.0, F.lit(0.0)).otherwise(s)
    prepared = df.select((y == positive).cast("double").alias("_y"),
                         s.alias("_s")).where(F.col("_s").isNotNull())
    counts = prepared.agg(_count_if(F.col("_y") == 1.0).alias("p"),
                          _count_if(F.col("_y") == 0.0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(prepared))
