"""The six learning tasks: which table, key, label and features, and how to clean.

A task is plain data; the runners in ``experiments`` turn it into Spark work.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from fitloom.functions.cleaning import quote, repair_number, repair_number_sql, row_mean
from fitloom.operators.columns import drop_missing
from fitloom.sources.schemas import KERNEL_RUN_COLUMNS, KERNEL_SETTINGS


@dataclass(frozen=True)
class Task:
    """One supervised task over one table.

    ``repaired`` lists text columns read as numbers after decimal-comma repair;
    ``runs`` lists columns averaged into the target ``label`` (then not used as
    features). ``task`` is 'binary', 'multiclass' or 'regression'.
    """

    dataset: str
    table: str
    key: str
    label: str
    task: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    repaired: tuple[str, ...] = ()
    runs: tuple[str, ...] = ()
    excluded: tuple[str, ...] = field(default=())

    @property
    def classify(self) -> bool:
        return self.task in ("binary", "multiclass")

    @property
    def features(self) -> list[str]:
        """Feature columns as the encoders see them (repaired ones as ``<c>__num``)."""
        return [*(numeric_name(c) if c in self.repaired else c for c in self.numeric),
                *self.categorical]

    def repair_stage(self) -> SQLTransformer | None:
        """A saveable stage adding ``<c>__num`` for each repaired text column, or None.

        It keeps every input column, so it scores raw rows with or without the
        label and with any extra columns.
        """
        if not self.repaired:
            return None
        exprs = [f"{repair_number_sql(c)} AS {quote(numeric_name(c))}" for c in self.repaired]
        return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")

    def repaired_table(self, raw: DataFrame) -> DataFrame:
        """The raw table with repaired columns replaced by their numbers, in place."""
        return raw.withColumns({c: repair_number(c) for c in self.repaired})

    def clean(self, raw: DataFrame, *others: str) -> DataFrame:
        """Repair text numbers and derive the target; keep key, label, features and the ``others`` named."""
        df = raw
        if self.repaired:
            df = df.withColumns({numeric_name(c): repair_number(c) for c in self.repaired})
        if self.runs:
            df = df.withColumn(self.label, row_mean(*self.runs))
        return df.select(self.key, self.label, *self.features, *others)

    def usable(self, raw: DataFrame, *others: str) -> DataFrame:
        """Cleaned rows without a null or NaN label or feature; the ``others`` named come along as they are."""
        return drop_missing(self.clean(raw, *others), [self.label, *self.features])

    def usable_raw(self, raw: DataFrame) -> DataFrame:
        """The raw rows (all columns, unrepaired) with usable features, labelled or not."""
        checks = {c: repair_number(c) for c in self.repaired}
        probe = raw.withColumns({f"__check_{i}": e for i, e in enumerate(checks.values())})
        names = {c: f"__check_{i}" for i, c in enumerate(checks)}
        subset = [names.get(c, c) for c in (*self.numeric, *self.categorical)]
        return drop_missing(probe, subset).select(*raw.columns)


def numeric_name(column: str) -> str:
    """Name of the number parsed from a repaired text column."""
    return f"{column}__num"


WEARABLE_NUMERIC = ("age", "how_tall_in_meters", "weight", "body_mass_index",
                    "x1", "y1", "z1", "x2", "y2", "z2", "x3", "y3", "z3", "x4", "y4", "z4")

TASKS: dict[str, Task] = {
    "collider": Task("collider", "collider_events", "event_id", "_c0", "binary",
                     tuple(f"_c{i}" for i in range(1, 29))),
    "mass": Task("mass", "mass_train", "event_id", "label", "binary",
                 (*[f"f{i}" for i in range(27)], "mass")),
    "terrain": Task("terrain", "terrain_cells", "cell_id", "_c54", "multiclass",
                    tuple(f"_c{i}" for i in range(54))),
    "wearable": Task("wearable", "wearable_readings", "reading_id", "class", "multiclass",
                     WEARABLE_NUMERIC, ("user", "gender"),
                     repaired=("how_tall_in_meters", "body_mass_index", "z4")),
    "kernel": Task("kernel", "kernel_runs", "config_id", "run_mean", "regression",
                   KERNEL_SETTINGS, runs=KERNEL_RUN_COLUMNS),
    "song": Task("song", "song_features", "song_id", "_c0", "regression",
                 tuple(f"_c{i}" for i in range(1, 91))),
}

# Models compared on each task by the batch experiments, in report order.
TASK_MODELS: dict[str, tuple[str, ...]] = {
    "collider": ("logistic_regression", "linear_svm"),
    "mass": ("logistic_regression", "linear_svm"),
    "terrain": ("random_forest", "mlp"),
    "wearable": ("random_forest", "mlp"),
    "kernel": ("regression_tree", "elastic_net"),
    "song": ("elastic_net", "regression_tree"),
}
