"""Sweep ``max_depth`` over each tree model's search grid to show where overfitting starts."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.credit.recipe import SEARCHES, DEFAULT_SETTINGS
from tabrisk.models.learners import applied_parameters, fit_classifier, not_honoured
from tabrisk.models.preparation import PreparedTable, clean_batch
from tabrisk.models.settings import SearchSpace, Settings
from tabrisk.models.training_set import FEATURES_COLUMN, assemble_features
from tabrisk.operators.frames import column, create_small_dataframe
from tabrisk.operators.metrics import classification_metrics
from tabrisk.plans.workspace import Workspace
from tabrisk.runtime import checkpoint, run_concurrently, map_concurrently

# Hyperparameters held constant for each model during the depth sweep.
FIXED_PARAMS = {
    "forest": {"n_trees": 100, "min_leaf_rows": 20, "max_leaves": 100},
    "boosted": {
        "n_trees": 150,
        "min_leaf_rows": 20,
        "max_leaves": 70,
        "learning_rate": 0.06,
    },
}

_SCHEMAS = {
    "summary": "n_trees int, depth_reached int, fit_roc_auc double, validation_roc_auc double",
    "settings": "params string, not_honoured array<string>",
    "trees": "tree_no int, depth int, n_leaves int",
}


def get_grid_depths(kind: str, settings: Settings) -> Sequence[int]:
    """Return the ``max_depth`` values in a model's search grid, falling back to the default grid."""
    return (
        settings.searches.get(kind, SearchSpace()).grid.get("max_depth")
        or SEARCHES[kind].grid["max_depth"]
    )


def compare_depths(
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    fixed_params: Mapping[str, Mapping[str, Any]] = FIXED_PARAMS,
) -> DataFrame:
    """Return the actual depth and the training and validation ROC AUC for each model and ``max_depth``.

    The data is preprocessed once for all fits. Writes three reports under ``reports/depths``: this ``summary``,
    ``settings`` (the applied parameters) and ``trees`` (each tree's depth and leaf count).
    """
    spark = workspace.spark
    table = workspace.load_training_table()
    prepared, cleaned_df = run_concurrently(
        spark,
        lambda: PreparedTable.fit(table.train, settings),
        lambda: clean_batch(table.validation, settings),
    )
    encoder = prepared.preparation.encoder
    label = column(settings.label).cast("double").alias("label")
    assembled_df = encoder.transform(cleaned_df).select(
        label, assemble_features(encoder.features)
    )
    training_set, validation_df = run_concurrently(
        spark, prepared.training_set, lambda: checkpoint(assembled_df)
    )
    combined_df = training_set.rows.select(
        "label", FEATURES_COLUMN, F.lit("fit").alias("part")
    ).unionByName(validation_df.withColumn("part", F.lit("validation")))

    def run_trial(trial: tuple[str, int]) -> dict[str, list[tuple]]:
        kind, depth = trial
        params = {
            **settings.parameters.get(kind, {}),
            **fixed_params[kind],
            "max_depth": depth,
        }
        ensemble = fit_classifier(kind, training_set, params, settings.seed)
        tree_shapes = ensemble.shapes(spark)
        metrics_df = classification_metrics(
            ensemble.score(combined_df), "label", ["part"]
        )
        auc_by_split = dict(metrics_df.select("part", "roc_auc").collect())
        return {
            "summary": [
                (
                    len(tree_shapes),
                    max(tree_shapes)[0],
                    auc_by_split["fit"],
                    auc_by_split.get("validation"),
                )
            ],
            "settings": [
                (
                    json.dumps(applied_parameters(kind, params)),
                    not_honoured(kind, params),
                )
            ],
            "trees": [
                (tree_no, *shape) for tree_no, shape in enumerate(tree_shapes, 1)
            ],
        }

    trials = [
        (kind, depth)
        for kind in fixed_params
        for depth in get_grid_depths(kind, settings)
    ]
    with training_set.keeping_layout():
        results = map_concurrently(spark, trials, run_trial)
        reports = {}
    for name, schema in _SCHEMAS.items():
        records = [
            (*trial, *record)
            for trial, result in results.items()
            for record in result[name]
        ]
        reports[name] = create_small_dataframe(
            spark, records, f"model string, max_depth int, {schema}"
        )
    return workspace.write_reports("depths", reports)["summary"]
