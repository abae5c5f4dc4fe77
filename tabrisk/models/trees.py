"""MLlib random forests and gradient-boosted trees, with per-feature SHAP contributions."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.shapley import Leaf, expected_value, shapley_values
from tabrisk.models.training_set import ModelInputs, TrainingSet
from tabrisk.operators.frames import column, create_small_dataframe, string_at_index
from tabrisk.runtime import ResourceLimiter, scratch_folder

# A running fit caches its rows deserialized, at about 8 bytes per cell. Fits block while this budget is exhausted.
FITTED_CELLS_PER_CORE = 32_000_000

_fit_cell_budget = ResourceLimiter()

Node = Mapping[str, Any]
Path = Mapping[int, tuple[float, float, float]]


# PySpark wraps each tree of a new model in a Python object, costing about 100 JVM calls per tree. During a search
# this takes longer than many of the fits, so these four subclasses skip the wrapping.
class _ForestModel(RandomForestClassificationModel):
    trees = None


class _BoostedModel(GBTClassificationModel):
    trees = None


class _Forest(RandomForestClassifier):
    _create_model = _ForestModel


class _Boosted(GBTClassifier):
    _create_model = _BoostedModel


def fit_forest(
    training: TrainingSet,
    seed: int,
    *,
    n_trees: int,
    max_depth: int,
    min_leaf_rows: int,
    row_share: float,
    features_per_split: float | str,
    impurity: str,
    max_bins: int,
    class_weight: str | None,
) -> "TreeEnsemble":
    """Fit a random forest. A row's score is the weighted fraction of positives in its leaf, averaged over trees."""
    estimator = _Forest(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        subsamplingRate=row_share,
        featureSubsetStrategy=_feature_subset(features_per_split),
        impurity=impurity,
        maxBins=max_bins,
        weightCol="weight",
        seed=seed,
    )
    # Copying drops the training summary, which references the session and so cannot be serialized to executors.
    return TreeEnsemble(training.inputs, _fit(estimator, training, class_weight).copy())


def fit_boosted(
    training: TrainingSet,
    seed: int,
    *,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
    min_leaf_rows: int,
    row_share: float,
    feature_share: float,
    max_bins: int,
    class_weight: str | None,
) -> "TreeEnsemble":
    """Fit gradient-boosted trees with log loss, subsampling rows per tree and features per split."""
    estimator = _Boosted(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        minInstancesPerNode=min_leaf_rows,
        subsamplingRate=row_share,
        featureSubsetStrategy=_feature_subset(feature_share),
        maxBins=max_bins,
        weightCol="weight",
        seed=seed,
    )
    return TreeEnsemble(training.inputs, _fit(estimator, training, class_weight))


def _feature_subset(strategy: float | str) -> str:
    # MLlib would interpret the string "1" as a single feature rather than a fraction.
    return "all" if strategy == 1 else str(strategy)


def _fit(
    estimator: _Forest | _Boosted, training: TrainingSet, class_weight: str | None
) -> _ForestModel | _BoostedModel:
    if sparse_features := [
        name for name in training.inputs.names if name in training.inputs.sparse_sizes
    ]:
        raise ValueError(
            f"Trees need another encoding than sparse_one_hot for {', '.join(sparse_features)}"
        )
    limit = (
        FITTED_CELLS_PER_CORE
        * training.rows.sparkSession.sparkContext.defaultParallelism
    )
    with _fit_cell_budget.take(
        training.sizes.total * (len(training.inputs.fills) + 1), limit
    ), training.keeping_layout():
        return estimator.fit(training.vector_examples(class_weight))


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted forest or boosted ensemble with the features it expects."""

    inputs: ModelInputs
    trees: RandomForestClassificationModel | GBTClassificationModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the positive-class probability, to assembled rows."""
        predictions_df = self.trees.transform(
            df.withColumn("features", array_to_vector(self.inputs.values()))
        )
        scored_df = predictions_df.withColumn(
            "score", vector_to_array("probability")[1]
        )
        return scored_df.drop("features", "rawPrediction", "probability", "prediction")

    def explain(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per input row and feature, with its value, ``contribution``, ``base_value`` and ``score``.

        The base value plus a row's contributions equals the score for a forest, or its log-odds for boosted trees.
        """
        explained_df = self._with_contributions(self.score(df))
        exploded_features = F.posexplode(F.arrays_zip("values", "contributions")).alias(
            "no", "cell"
        )
        return explained_df.select(
            column(key), "base_value", "score", exploded_features
        ).select(
            column(key),
            string_at_index(self.inputs.names, "no").alias("feature"),
            F.col("cell.values").alias("feature_value"),
            F.col("cell.contributions").alias("contribution"),
            "base_value",
            "score",
        )

    def feature_importance(self, df: DataFrame, n_top: int = 10) -> DataFrame:
        """Return the top features by mean absolute contribution, with ``importance`` scaled to a maximum of 1."""
        leaves = self.leaves(df.sparkSession)
        n_features = len(self.inputs.names)

        def sum_abs_contributions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                shap_values = shapley_values(
                    leaves, batch["values"].flatten().to_numpy().reshape(-1, n_features)
                )
                totals = {
                    "total": np.abs(shap_values).sum(axis=0),
                    "n_rows": np.full(n_features, len(shap_values)),
                }
                yield pa.record_batch({"no": np.arange(n_features), **totals})

        mean_abs_contributions = (
            df.select(self.inputs.values().alias("values"))
            .mapInArrow(sum_abs_contributions, "no long, total double, n_rows long")
            .groupBy("no")
            .agg(F.sum("total") / F.sum("n_rows"))
            .collect()
        )
        ranked = sorted(
            (-mean, self.inputs.names[index]) for index, mean in mean_abs_contributions
        )[:n_top]
        records = [
            (
                rank,
                feature,
                abs(negated_mean),
                abs(negated_mean / ranked[0][0]) if ranked[0][0] else None,
            )
            for rank, (negated_mean, feature) in enumerate(ranked, 1)
        ]
        schema = (
            "place int, feature string, mean_abs_contribution double, importance double"
        )
        return create_small_dataframe(df.sparkSession, records, schema)

    def leaves(self, spark: SparkSession) -> list[Leaf]:
        """Return the leaves of all trees, scaled so that those a row reaches sum to the explained output."""
        trees = self._nodes(spark)
        weights = self.trees.treeWeights
        leaves = []
        for tree_id, nodes in sorted(trees.items()):
            for node, path in _iter_leaf_paths(nodes, nodes[0], {}):
                if isinstance(self.trees, GBTClassificationModel):
                    output = 2 * weights[tree_id] * node["prediction"]
                else:
                    output = (
                        node["impurityStats"][1]
                        / (sum(node["impurityStats"]) or 1)
                        / len(trees)
                    )
                leaves.append(
                    Leaf(
                        output,
                        np.array(list(path), int),
                        *np.reshape(list(path.values()), (-1, 3)).T,
                    )
                )
        return leaves

    def shapes(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Return the depth and leaf count of each tree."""
        return [
            (_depth(nodes, nodes[0]), (len(nodes) + 1) // 2)
            for _, nodes in sorted(self._nodes(spark).items())
        ]

    def _nodes(self, spark: SparkSession) -> dict[int, dict[int, Node]]:
        # MLlib only exposes per-node row counts to Python through the saved model's node table.
        with scratch_folder(spark) as folder:
            self.trees.save(folder)
        trees: dict[int, dict[int, Node]] = {}
        for row in spark.read.parquet(f"{folder}/data").toArrow().to_pylist():
            trees.setdefault(row["treeID"], {})[row["nodeData"]["id"]] = row["nodeData"]
        return trees

    def _with_contributions(self, df: DataFrame) -> DataFrame:
        leaves = self.leaves(df.sparkSession)
        n_features = len(self.inputs.names)

        @F.arrow_udf("array<double>")
        def compute_contributions(values: pa.Array) -> pa.Array:
            shap_values = shapley_values(
                leaves, values.flatten().to_numpy().reshape(-1, n_features)
            )
            return pa.ListArray.from_arrays(
                np.arange(len(values) + 1) * n_features, shap_values.ravel()
            )

        return df.withColumn("values", self.inputs.values()).withColumns(
            {
                "contributions": compute_contributions("values"),
                "base_value": F.lit(expected_value(leaves)),
            }
        )


def _depth(nodes: Mapping[int, Node], node: Node) -> int:
    if node["leftChild"] < 0:
        return 0
    return 1 + max(
        _depth(nodes, nodes[node[side]]) for side in ("leftChild", "rightChild")
    )


def _iter_leaf_paths(
    nodes: Mapping[int, Node], node: Node, path: Path
) -> Iterator[tuple[Node, Path]]:
    """Yield each leaf under ``node``, with (lower bound, upper bound, row fraction) per split feature on its path.

    The lower bound is exclusive and the upper bound is inclusive.
    """
    if node["leftChild"] < 0:
        yield node, path
        return
    feature, (threshold,) = (
        node["split"]["featureIndex"],
        node["split"]["leftCategoriesOrThreshold"],
    )
    left = nodes[node["leftChild"]]
    right = nodes[node["rightChild"]]
    lower, upper, fraction = path.get(feature, (-math.inf, math.inf, 1.0))
    fraction_per_row = fraction / (left["rawCount"] + right["rawCount"])
    yield from _iter_leaf_paths(
        nodes,
        left,
        {
            **path,
            feature: (
                lower,
                min(upper, threshold),
                fraction_per_row * left["rawCount"],
            ),
        },
    )
    yield from _iter_leaf_paths(
        nodes,
        right,
        {
            **path,
            feature: (
                max(lower, threshold),
                upper,
                fraction_per_row * right["rawCount"],
            ),
        },
    )
