"""Label and feature encoding with Spark ML stages.

Two encodings are offered. The indexer encoding indexes the label and each
categorical column by frequency (most frequent first, ties by the value as a
string), one-hot encodes the categories with the last level dropped and
assembles numeric columns, then one-hot blocks, in list order. The formula
encoding uses ``RFormula`` with the dot form, one column as target and every
other column as a term.

Category levels and labels are the only data that reach the driver: a fitted
indexer holds them, as in any Spark ML pipeline. They are counted on the cluster
first, and a column with more than ``LEVEL_LIMIT`` of them fails with its name.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (OneHotEncoder, RFormula, SQLTransformer,
                                StringIndexer, StringIndexerModel, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.cleaning import quote
from fitloom.operators.estimators import FEATURES, LABEL
from fitloom.sources.storage import checkpointed

ORDER = "frequencyDesc"
LEVEL_LIMIT = 100_000


def check_levels(df: DataFrame, columns: list[str], limit: int = LEVEL_LIMIT) -> None:
    """Fail if a column has more distinct values than an encoder on the driver should hold.

    The values of all columns are counted in one pass of sketches, to about one percent.
    """
    if not columns:
        return
    counts = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(quote(c)).cast("string"), 14)) for c in columns]).first()
    too_many = [f"{c!r} has about {n:,}" for c, n in zip(columns, counts, strict=True) if n > limit]
    if too_many:
        raise ValueError(f"column {', '.join(too_many)} levels; an encoder takes {limit:,} at most")


def index_suffix(c: str) -> str:
    return f"{c}__idx"


def vector_suffix(c: str) -> str:
    return f"{c}__vec"


def fit_label_indexer(df: DataFrame, label: str, out: str = LABEL) -> StringIndexerModel:
    """Index label values by frequency; decoding uses ``model.labels``."""
    check_levels(df, [label])
    return StringIndexer(inputCol=label, outputCol=out, stringOrderType=ORDER,
                         handleInvalid="error").fit(df)


def fit_category_indexer(df: DataFrame, columns: list[str],
                         handle_invalid: str = "error") -> StringIndexerModel:
    """One multi-column indexer: one counting pass for every categorical column."""
    check_levels(df, columns)
    return StringIndexer(inputCols=columns, outputCols=[index_suffix(c) for c in columns],
                         stringOrderType=ORDER, handleInvalid=handle_invalid).fit(df)


def frequency_index(df: DataFrame, column: str, index_name: str) -> DataFrame:
    """(value, index, rows) for every distinct non-null value of ``column``.

    The index is 0.0 for the most frequent value and rises with falling frequency,
    ties by the value as a string, as the fitted encoders number their levels. No
    level reaches the driver: counted values are sorted across the cluster, and each
    partition adds the number of values that lie before it.
    """
    counts = (df.where(F.col(quote(column)).isNotNull())
              .groupBy(F.col(quote(column)).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    order = [F.desc("rows"), F.asc("value")]
    ranged = checkpointed(counts.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return (ranged.withColumn("_place", place).join(F.broadcast(offsets), "_part")  # a row per partition
            .select("value", (F.col("_before") + F.col("_place")).cast("double").alias(index_name), "rows"))


def one_hot_block(df: DataFrame, column: str) -> DataFrame:
    """Index ``column`` by frequency and one-hot encode it, last level dropped.

    Returns ``df`` plus ``<column>__vec`` as an array of k - 1 doubles; rows with
    a null value are left out; a single level cannot be encoded and fails.
    """
    present = df.where(F.col(quote(column)).isNotNull())
    indexer = fit_category_indexer(present, [column])
    k = len(indexer.labelsArray[0])
    if k < 2:
        raise ValueError(f"column {column!r} has {k} level(s); one-hot needs at least two")
    indexed = indexer.transform(present)
    ohe = OneHotEncoder(inputCols=[index_suffix(column)], outputCols=[vector_suffix(column)],
                        dropLast=True, handleInvalid="error").fit(indexed)
    return (ohe.transform(indexed)
            .withColumn(vector_suffix(column), vector_to_array(F.col(vector_suffix(column))))
            .drop(index_suffix(column)))


def feature_width(df: DataFrame, column: str = FEATURES) -> int:
    """Length of an assembled vector column, read from its ML attribute metadata."""
    meta = df.schema[column].metadata.get("ml_attr", {})
    if "num_attrs" in meta:
        return int(meta["num_attrs"])
    attrs = meta.get("attrs", {})
    return sum(len(v) for v in attrs.values())


def safe_suffix(c: str) -> str:
    return f"{c}__safe"


class IndexerEncoding:
    """Fitted indexer encoding of one table: label, categories, one-hot, assembler.

    ``numeric`` and ``categorical`` give the feature order; the label indexer is
    fitted only for classification. ``stages`` is the list of fitted stages
    that turn rows into ``_features``. Its gate stage marks rows that cannot be
    encoded (missing number, null or unseen category) in ``_usable`` and keeps
    the later stages from failing on them, so a scoring pipeline returns null
    for such rows instead of failing the job. Training input holds usable rows
    only, so there the gate changes nothing.
    """

    def __init__(self, df: DataFrame, label: str | None, numeric: list[str],
                 categorical: list[str], classify: bool, level_limit: int = LEVEL_LIMIT):
        self.numeric, self.categorical = list(numeric), list(categorical)
        self.types = dict(df.dtypes)
        self.label_model = None
        self.category_model = None
        self._levels: dict[str, list[str]] = {}
        self._labels: list[str] = []
        indexed = ([label] if (classify and label) else []) + self.categorical
        stages: list[Transformer] = []
        check_levels(df, indexed, level_limit)
        if indexed:
            # One counting pass for the label and every categorical column.
            fitted = StringIndexer(inputCols=indexed, outputCols=[index_suffix(c) for c in indexed],
                                   stringOrderType=ORDER, handleInvalid="keep").fit(df)
            levels = [list(v) for v in fitted.labelsArray]
            if classify and label:
                self._labels = levels.pop(0)
                self.label_model = StringIndexerModel.from_labels(
                    self._labels, inputCol=label, outputCol=LABEL, handleInvalid="error")
            self._levels = dict(zip(self.categorical, levels))
            if self.categorical:
                self.category_model = StringIndexerModel.from_arrays_of_labels(
                    levels, inputCols=self.categorical,
                    outputCols=[index_suffix(c) for c in self.categorical], handleInvalid="keep")
                stages.append(self.category_model)
        stages.append(self._gate())
        if self.categorical:
            # Fit the encoder from metadata alone: k levels each, no pass over the data.
            probe = df.limit(0).select(*[
                F.lit(0.0).alias(safe_suffix(index_suffix(c)), metadata={"ml_attr": {
                    "type": "nominal", "vals": [str(i) for i in range(len(levels))],
                    "name": safe_suffix(index_suffix(c))}})
                for c, levels in self.levels.items()])
            ohe = OneHotEncoder(inputCols=[safe_suffix(index_suffix(c)) for c in self.categorical],
                                outputCols=[vector_suffix(c) for c in self.categorical],
                                dropLast=True, handleInvalid="error").fit(probe)
            stages.append(ohe)
        inputs = self.numeric + [vector_suffix(c) for c in self.categorical]
        stages.append(VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="keep"))
        self.stages = stages

    @property
    def labels(self) -> list[str]:
        """Label values in index order (classification only)."""
        return list(self._labels)

    @property
    def levels(self) -> dict[str, list[str]]:
        """Levels of each categorical column in index order."""
        return {c: list(v) for c, v in self._levels.items()}

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(v) - 1 for v in self.levels.values())

    def _gate(self) -> SQLTransformer:
        """Flag rows the encoders can take, and zero the category index of others.

        ``_usable`` is computed once per row; numeric columns are left as they
        are (the assembler keeps a missing number as NaN, the final stage of a
        scoring pipeline nulls the prediction), and an unseen or null category,
        indexed past the known levels, becomes index 0 so one-hot encoding
        never fails.
        """
        ok = [f"{quote(c)} IS NOT NULL" + (f" AND NOT isnan({quote(c)})"
                                           if self.types.get(c) in ("double", "float") else "")
              for c in self.numeric]
        ok += [f"{quote(index_suffix(c))} < {len(levels)}" for c, levels in self.levels.items()]
        usable = " AND ".join(f"({x})" for x in ok) if ok else "true"
        safe = [f"CASE WHEN {quote(index_suffix(c))} < {len(levels)} THEN "
                f"{quote(index_suffix(c))} ELSE 0D END AS {quote(safe_suffix(index_suffix(c)))}"
                for c, levels in self.levels.items()]
        extra = "".join(f", {x}" for x in safe)
        return SQLTransformer(statement=f"SELECT *, {usable} AS _usable{extra} FROM __THIS__")

    @property
    def saveable(self) -> PipelineModel:
        """All fitted encoders as one pipeline, the label's first.

        It takes later rows, with or without a label: one that is null or was never seen
        gets the index after the last known label.
        """
        label = []
        if self.label_model:
            label = [self.label_model.copy({self.label_model.handleInvalid: "keep"})]
        return PipelineModel(stages=[*label, *self.stages])

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode ``df``; adds ``_label`` when a label indexer was fitted."""
        out = self.label_model.transform(df) if self.label_model else df
        return PipelineModel(stages=list(self.stages)).transform(out)


# Level name given to empty text before formula encoding: one-hot attribute
# names are built from level names, and an empty name is rejected. U+0000
# sorts before every other non-empty text, as the empty text does, so ties in
# frequency keep their order.
EMPTY_LEVEL = "\\u0000"


def term_name(column: str) -> str:
    """Name of a column's copy that enters a formula."""
    return f"{column}__term"


def term_columns(df: DataFrame, columns: list[str]) -> SQLTransformer:
    """A saveable stage that copies columns as terms of a formula, and flags rows that have them all.

    Terms are named by ``term_name``; an empty text becomes a level with a name. ``_usable`` is
    false where a term is null or NaN.
    """
    types = dict(df.dtypes)
    terms = [f"CASE WHEN {quote(c)} = '' THEN '{EMPTY_LEVEL}' ELSE {quote(c)} END" if types[c] == "string" else quote(c)
             for c in columns]
    present = [f"{quote(c)} IS NOT NULL" + (f" AND NOT isnan({quote(c)})" if types[c] in ("double", "float") else "") for c in columns]
    named = ", ".join(f"{term} AS {quote(term_name(c))}" for c, term in zip(columns, terms, strict=True))
    return SQLTransformer(statement=f"SELECT *, {named}, {' AND '.join(present)} AS _usable FROM __THIS__")


def fit_formula(df: DataFrame, target: str, classify: bool, handle_invalid: str = "keep", level_limit: int = LEVEL_LIMIT):
    """Fit ``target ~ .`` over every column of ``df``.

    Numeric columns enter as they are, text columns are indexed by frequency
    and one-hot encoded with the last level dropped; with ``keep`` a level
    unseen at fit time gets its own slot. Classification forces the target to
    be indexed by frequency too. The caller passes only target and terms, so
    keys never leak into the formula; ``target`` must be a plain identifier
    (letters, digits, underscores), which the formula parser accepts.
    """
    check_levels(df, [c for c, kind in df.dtypes if kind == "string"], level_limit)
    formula = RFormula(formula=f"{target} ~ .", featuresCol=FEATURES, labelCol=LABEL,
                       forceIndexLabel=classify, handleInvalid=handle_invalid,
                       stringIndexerOrderType=ORDER)
    return formula.fit(df)
