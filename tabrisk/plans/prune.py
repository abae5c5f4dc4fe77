"""Prune low-importance and highly correlated features, and measure the effect on model performance."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabrisk.credit.recipe import DEFAULT_SETTINGS
from tabrisk.models.preparation import clean_batch
from tabrisk.models.risk_model import RiskModel
from tabrisk.models.settings import FeaturePruning, Settings
from tabrisk.operators.frames import create_small_dataframe, union_all
from tabrisk.operators.metrics import compare_models
from tabrisk.operators.profiling import correlations
from tabrisk.plans.train import train_model
from tabrisk.plans.workspace import Workspace
from tabrisk.runtime import checkpoint, run_concurrently
from tabrisk.sources import files
from tabrisk.sources.store import StoredOutput

SETTINGS_FILE = "settings.json"

_PRUNING_REPORT_SCHEMA = """
    feature string, importance double, place int, outcome string, twin string, r double,
    roc_auc_full double, roc_auc_pruned double
"""


def prune_features(
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    kind: str = "boosted",
    name: str = "pruned",
) -> DataFrame:
    """Evaluate a tree model's features on the training split, then refit without the weak and redundant ones.

    Saves the pruned model as ``name`` and returns the per-feature decisions. The decisions, both models' validation
    scores and the keep list (as a settings file) are written under ``reports/<name>``. A source column that is
    encoded as several features is retained if any of them is selected.
    """
    spark = workspace.spark
    table = workspace.load_training_table()
    full_model, validation_df = run_concurrently(
        spark,
        lambda: RiskModel.fit(table.train, kind, settings),
        lambda: clean_batch(table.validation, settings),
    )
    matrix = checkpoint(full_model.preparation.matrix(table.train, frozen=True))
    ranking, correlated_pairs = run_concurrently(
        spark,
        lambda: sorted(
            full_model.feature_importance(matrix, len(full_model.features)).collect()
        ),
        lambda: correlations(matrix, full_model.features)
        .filter(F.abs("r") > settings.pruning.max_correlation)
        .collect(),
    )
    decisions = list(
        select_features(
            ranking,
            {frozenset(pair[:2]): pair.r for pair in correlated_pairs},
            settings.pruning,
        )
    )
    selected_features = {
        feature for feature, _, _, outcome, _, _ in decisions if outcome == "kept"
    }
    if not selected_features:
        raise ValueError("No feature moves the model enough to be kept")

    required_columns = {
        source
        for feature, source in zip(
            full_model.features, full_model.preparation.encoder.origins
        )
        if feature in selected_features
    }
    overrides = settings.changes_to_keep(
        [column for column in validation_df.columns if column in required_columns]
    )
    with get_pruned_settings_output(workspace, name).publish() as version:
        files.write_json(spark, f"{version.path}/{SETTINGS_FILE}", overrides)
    models = {
        "full": full_model,
        "pruned": train_model(workspace, kind, settings.updated(overrides), name),
    }

    scores_df = workspace.report(name, "validation_scores").replace(
        _score_models(models, validation_df)
    )
    auc_by_model = {
        row.model: row.roc_auc
        for row in compare_models(scores_df, settings.label, list(models)).collect()
    }
    records = [
        (*decision, auc_by_model["full"], auc_by_model["pruned"])
        for decision in decisions
    ]
    return workspace.report(name, "verdicts").replace(
        create_small_dataframe(spark, records, _PRUNING_REPORT_SCHEMA)
    )


def get_pruned_settings_output(workspace: Workspace, name: str) -> StoredOutput:
    """Return the output location of a pruned model's settings file."""
    return StoredOutput(workspace.spark, workspace.report(name, "keep_list").path)


def select_features(
    ranking: Sequence[Row],
    high_correlations: Mapping[frozenset[str], float],
    thresholds: FeaturePruning,
) -> Iterator[tuple]:
    """Yield a pruning decision for each feature, in descending order of importance.

    ``high_correlations`` maps each feature pair that exceeds the correlation threshold to its correlation.
    A model with no tree splits has no importances, in which case no feature is marked as weak.
    """
    selected_features: list[str] = []
    for row in ranking:
        correlated_feature = next(
            (
                other
                for other in selected_features
                if frozenset((row.feature, other)) in high_correlations
            ),
            None,
        )
        if row.importance is not None and row.importance < thresholds.min_importance:
            decision = "weak", None, None
        elif correlated_feature is not None:
            decision = (
                "redundant",
                correlated_feature,
                high_correlations[frozenset((row.feature, correlated_feature))],
            )
        else:
            decision = "kept", None, None
            selected_features.append(row.feature)
        yield row.feature, row.importance, row.place, *decision


def _score_models(models: Mapping[str, RiskModel], cleaned_df: DataFrame) -> DataFrame:
    return union_all(
        model.score_matrix(model.preparation.encoder.transform(cleaned_df)).select(
            F.lit(name).alias("model"), model.key, model.label, "score"
        )
        for name, model in models.items()
    )
