"""Training sets and feature assembly for classifiers."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from itertools import pairwise

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions import sql
from tabrisk.functions.scalars import array_literal
from tabrisk.operators.batches import BATCH_COLUMN, batch_number_sql
from tabrisk.operators.frames import column, with_expressions
from tabrisk.operators.sampling import ClassSizes
from tabrisk.runtime import cached, checkpoint, materialize

# Classifiers read features from a single array column, which keeps query plans small regardless of feature count.
FEATURES_COLUMN = "_features"

# At every tree level, each task shuffles one histogram per node and feature, regardless of its row count.
MIN_CELLS_PER_TASK = 1_000_000
MAX_CELLS_PER_TASK = 12_000_000
SMALL_FIT_TASKS = 6


def assemble_features(features: Iterable[str]) -> Column:
    """Assemble the feature columns into the array column that classifiers read."""
    return F.expr(
        f"CAST({sql.array(map(sql.quoted, features))} AS array<double>) AS {FEATURES_COLUMN}"
    )


def store_by_batch(df: DataFrame, n_features: int) -> DataFrame:
    """Materialize assembled rows partitioned by batch, with one column per feature for better compression."""
    passthrough_cols = [column(name) for name in df.columns if name != FEATURES_COLUMN]
    feature_cols = [f"{FEATURES_COLUMN}{index}" for index in range(n_features)]
    wide_df = with_expressions(
        df,
        {
            name: f"{FEATURES_COLUMN}[{index}]"
            for index, name in enumerate(feature_cols)
        },
    )
    return materialize(
        wide_df.drop(FEATURES_COLUMN), partition_by=[BATCH_COLUMN]
    ).select(*passthrough_cols, assemble_features(feature_cols))


@dataclass(frozen=True)
class ModelInputs:
    """The assembled features in order, each with the training mean used to impute missing values.

    A feature in ``sparse_sizes`` represents a one-hot vector of that size and stores its active index.
    """

    fills: Mapping[str, float]
    sparse_sizes: Mapping[str, int] = field(default_factory=dict)
    hidden: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        """The names of the features passed to the model."""
        return [name for name in self.fills if name not in self.hidden]

    def values(self) -> Column:
        """Return the model's input array, with nulls imputed and hidden features removed."""
        return self.shown(self.filled())

    def filled(self) -> Column:
        """Return the full feature array with nulls imputed."""
        fill_values = array_literal(list(self.fills.values()), "array<double>")
        # Higher-order array functions are interpreted, so only apply zip_with to rows that contain nulls.
        # array_contains returns null when the array has a null element and no match.
        is_complete = F.array_contains(FEATURES_COLUMN, math.nan).isNotNull()
        imputed = F.zip_with(
            FEATURES_COLUMN,
            fill_values,
            lambda value, fill_value: F.coalesce(value, fill_value),
        )
        return F.when(is_complete, F.col(FEATURES_COLUMN)).otherwise(imputed)

    def shown(self, feature_array: Column) -> Column:
        """Remove the hidden features from a full feature array."""
        if not self.hidden:
            return feature_array
        bounds = [
            0,
            *(index for index, name in enumerate(self.fills, 1) if name in self.hidden),
            len(self.fills) + 1,
        ]
        slices = ((lower + 1, upper - lower - 1) for lower, upper in pairwise(bounds))
        return F.concat(
            *(
                F.slice(feature_array, start, length)
                for start, length in slices
                if length
            )
        )


@dataclass(frozen=True)
class TrainingSet:
    """Resampled rows of ``id``, ``label`` and assembled features, materialized for training with ``n_tasks`` tasks.

    ``layout`` holds the same rows, repartitioned and sorted for tree models. It is only evaluated for those models.
    """

    rows: DataFrame
    layout: DataFrame
    n_tasks: int
    key: str
    sizes: ClassSizes
    inputs: ModelInputs

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], key: str, label: str
    ) -> "TrainingSet":
        """Build a training set from assembled rows. ``df`` should be cheap to scan."""
        return cls.of_batches(df, features, key, label, [ClassSizes.of(df, label)])[0]

    @classmethod
    def of_batches(
        cls,
        df: DataFrame,
        features: Sequence[str],
        key: str,
        label: str,
        sizes: Sequence[ClassSizes],
        sparse_sizes: Mapping[str, int] | None = None,
    ) -> list["TrainingSet"]:
        """Build one training set per batch of assembled rows, given each batch's class sizes.

        All batches are written in one pass, and each training set reads only its own partition.
        """
        columns = (
            column(key).alias("id"),
            column(label).cast("double").alias("label"),
            FEATURES_COLUMN,
        )
        if len(sizes) == 1:
            stored_df = checkpoint(df.select(*columns))
        else:
            stored_df = store_by_batch(df.select(*columns, BATCH_COLUMN), len(features))
        return cls.of_stored(stored_df, features, key, sizes, sparse_sizes)

    @classmethod
    def of_stored(
        cls,
        stored_df: DataFrame,
        features: Sequence[str],
        key: str,
        sizes: Sequence[ClassSizes],
        sparse_sizes: Mapping[str, int] | None = None,
    ) -> list["TrainingSet"]:
        """Like ``of_batches``, for rows already materialized with ``id``, a double ``label`` and assembled features."""
        for batch_sizes in sizes:
            batch_sizes.require_both()
        n_batches = len(sizes)
        n_tasks = _task_count(
            max(batch_sizes.total for batch_sizes in sizes) * (len(features) + 1)
        )
        batch_dfs = (
            [stored_df]
            if n_batches == 1
            else [
                stored_df.filter(f"{BATCH_COLUMN} = {batch}")
                for batch in range(n_batches)
            ]
        )
        means = {
            (batch, index): mean
            for batch, index, mean in feature_means(stored_df, n_batches).collect()
        }
        fills = (
            {
                name: means.get((batch, index)) or 0.0
                for index, name in enumerate(features)
            }
            for batch in range(n_batches)
        )
        inputs = (ModelInputs(batch_fills, sparse_sizes or {}) for batch_fills in fills)
        return [
            cls(
                batch_df,
                _repartition_deterministically(batch_df, batch_inputs, n_tasks),
                n_tasks,
                key,
                batch_sizes,
                batch_inputs,
            )
            for batch_df, batch_sizes, batch_inputs in zip(batch_dfs, sizes, inputs)
        ]

    def without(self, features: Iterable[str]) -> "TrainingSet":
        """Return a copy with the given features hidden from the model."""
        inputs = replace(self.inputs, hidden=list(features))
        if not inputs.names:
            raise ValueError("A model needs at least one feature that is not hidden")
        return replace(self, inputs=inputs)

    def examples(self, class_weight: str | None) -> DataFrame:
        """Select ``label``, ``weight`` and ``values``. 'balanced' gives both classes the same total weight."""
        return self.rows.select(
            "label", self._weight(class_weight), self.inputs.values().alias("values")
        )

    def keeping_layout(self) -> AbstractContextManager[DataFrame]:
        """Cache ``layout`` within a context, so every pass of every tree fit reuses one shuffle and sort."""
        return cached(self.layout, StorageLevel.DISK_ONLY)

    def vector_examples(self, class_weight: str | None) -> DataFrame:
        """Return examples for MLlib trees. Class and feature counts in the metadata save a pass to infer each."""
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        features_metadata = {"ml_attr": {"num_attrs": len(self.inputs.names)}}
        return self.layout.select(
            F.col("label").alias("label", metadata=label_metadata),
            self._weight(class_weight),
            array_to_vector(self.inputs.shown(F.col("values"))).alias(
                "features", metadata=features_metadata
            ),
        )

    def _weight(self, class_weight: str | None) -> Column:
        if class_weight not in ("balanced", None):
            raise ValueError(
                f"The class weight must be 'balanced' or None, not {class_weight!r}"
            )
        return (
            self.sizes.balanced_weight("label") if class_weight else F.lit(1.0)
        ).alias("weight")


def feature_means(df: DataFrame, n_batches: int) -> DataFrame:
    """Compute the mean per batch and feature index. One aggregate per feature would be too wide for codegen."""
    exploded_df = df.selectExpr(
        f"{batch_number_sql(n_batches)} AS {BATCH_COLUMN}",
        f"posexplode({FEATURES_COLUMN}) AS (place, value)",
    )
    return exploded_df.groupBy(BATCH_COLUMN, "place").agg(
        F.expr(f"avg({sql.as_double('value')}) AS mean")
    )


def _repartition_deterministically(
    df: DataFrame, inputs: ModelInputs, n_tasks: int
) -> DataFrame:
    """Repartition and sort the imputed ``values`` by ``id``, so that seeded fits are reproducible.

    Casting to float prevents tree splits between values that differ only because of summation order.
    """
    imputed_df = df.select(
        "id", "label", inputs.filled().cast("array<float>").alias("values")
    )
    return imputed_df.repartition(n_tasks, "id").sortWithinPartitions("id")


def _task_count(n_cells: int) -> int:
    """Choose the number of tasks for a fit.

    Training makes hundreds of short passes, so small inputs use few tasks. Large inputs use enough to cap task size.
    """
    return max(
        min(math.ceil(n_cells / MIN_CELLS_PER_TASK), SMALL_FIT_TASKS),
        math.ceil(n_cells / MAX_CELLS_PER_TASK),
    )
