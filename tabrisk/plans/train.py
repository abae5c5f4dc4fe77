"""Training jobs: fit one model as configured, or tune all four and save the best."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabrisk.credit.recipe import DEFAULT_SETTINGS
from tabrisk.models.learners import MODEL_KINDS, applied_parameters
from tabrisk.models.linear import LogisticModel
from tabrisk.models.preparation import clean_batch
from tabrisk.models.risk_model import RiskModel
from tabrisk.models.search import TunedModel, tune
from tabrisk.models.settings import Settings
from tabrisk.operators.frames import create_small_dataframe, union_all
from tabrisk.operators.metrics import METRICS, compare_models, rank_models
from tabrisk.plans.prepare import prepare_training_table
from tabrisk.plans.score import build_new_batch_matrix
from tabrisk.plans.summaries import StoredSummaries
from tabrisk.plans.workspace import Workspace
from tabrisk.runtime import checkpoint, run_concurrently, map_concurrently
from tabrisk.sources.tables import Inputs

log = logging.getLogger(__name__)


def get_training_fingerprint(kind: str, settings: Settings) -> dict[str, str]:
    """Return a fingerprint of everything an untuned model depends on, other than the training table."""
    relevant_settings = settings.describe(
        "cleaning", "encoding", "resampling", "n_folds", "threshold", "seed"
    )
    parameters = applied_parameters(kind, settings.parameters.get(kind, {}))
    return {
        "kind": kind,
        "settings": relevant_settings,
        "parameters": json.dumps(parameters),
    }


def train_model(
    workspace: Workspace,
    kind: str,
    settings: Settings = DEFAULT_SETTINGS,
    name: str | None = None,
) -> RiskModel:
    """Fit one model on the stored training split without tuning, and save it as ``name`` (default: ``kind``)."""
    table = workspace.load_training_table()
    model = RiskModel.fit(table.train, kind, settings)
    workspace.save_model(
        name or kind, model, table, get_training_fingerprint(kind, settings)
    )
    write_coefficients(workspace, model, name or kind)
    return model


def train_and_score(
    inputs: Inputs, workspace: Workspace, kind: str, settings: Settings, name: str
) -> DataFrame:
    """Train and save a model from the raw tables with custom settings, then score the training and new batches.

    Scoring uses the reloaded model. The scores are written under ``reports/<name>`` and returned with these columns:
    ``batch`` ('train' or 'new'), the key, the label (0 or 1, where known) and ``score``.
    """
    table = prepare_training_table(inputs, workspace, settings, keep_summaries=True)
    train_model(workspace, kind, settings, name)
    stored_model = workspace.load_model(name)
    train_scores_df = stored_model.model.score(
        table.rows.drop("split"), frozen=True
    ).select(settings.key, settings.label, "score")
    new_matrix = build_new_batch_matrix(
        inputs, stored_model, summarise=StoredSummaries(workspace).current
    )
    new_scores_df = stored_model.model.score_matrix(new_matrix).select(
        settings.key, "score"
    )
    batches = (
        df.select(F.lit(batch).alias("batch"), "*")
        for batch, df in {"train": train_scores_df, "new": new_scores_df}.items()
    )
    return workspace.report(name, "scores").replace(union_all(batches))


def write_coefficients(workspace: Workspace, model: RiskModel, name: str) -> None:
    """For a linear model, write its coefficients by feature name under ``reports/<name>``."""
    if isinstance(model.classifier, LogisticModel):
        coefficients_df = create_small_dataframe(
            workspace.spark, model.classifier.terms, "term string, coefficient double"
        )
        workspace.write_reports(name, {"coefficients": coefficients_df})


def tune_models(
    workspace: Workspace, kinds: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> dict[str, TunedModel]:
    """Tune and refit models on the stored training split, and write the search results under ``reports/<kind>``."""
    tuned_models = tune(workspace.load_training_table().train, kinds, settings)
    searched_kinds = [kind for kind in kinds if tuned_models[kind].search]
    map_concurrently(
        workspace.spark,
        searched_kinds,
        lambda kind: workspace.write_reports(kind, tuned_models[kind].search.reports),
    )
    return tuned_models


def tune_for_validation(
    workspace: Workspace, kinds: Sequence[str], settings: Settings
) -> tuple[dict[str, TunedModel], DataFrame]:
    """Run ``tune_models`` and return the models with a checkpointed validation matrix from their shared encoder."""
    tuned_models, validation_df = run_concurrently(
        workspace.spark,
        lambda: tune_models(workspace, kinds, settings),
        lambda: clean_batch(workspace.load_training_table().validation, settings),
    )
    return tuned_models, checkpoint(
        tuned_models[kinds[0]].model.preparation.encoder.transform(validation_df)
    )


def select_model(
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    kinds: Sequence[str] = MODEL_KINDS,
) -> DataFrame:
    """Tune and rank each kind of model, and save the best under its kind unless it is a baseline.

    Models with a hyperparameter search are ranked by their mean cross-validation metrics, the rest by their
    validation metrics. Writes the leaderboard and every model's validation metrics under ``reports/selection``,
    and returns the leaderboard.
    """
    tuned_models, matrix = tune_for_validation(workspace, kinds, settings)
    scores_df = union_all(
        tuned_models[kind]
        .model.score_matrix(matrix)
        .select(F.lit(kind).alias("model"), settings.label, "score")
        for kind in kinds
    )
    metrics_df = compare_models(scores_df, settings.label, kinds, settings.threshold)
    validation_metrics = (
        workspace.report("selection", "validation_metrics")
        .replace(metrics_df)
        .collect()
    )

    ranked_df = _rank_tuned_models(
        workspace.spark,
        tuned_models,
        {row.model: row for row in validation_metrics},
        settings,
    )
    ranking = sorted(ranked_df.collect(), key=lambda row: row.place)
    best = ranking[0]
    log.info(
        "By %s, the best model is %s and the worst %s",
        settings.primary_metric,
        best.model,
        ranking[-1].model,
    )
    if not best.is_baseline:
        workspace.save_model(
            best.model, tuned_models[best.model].model, workspace.load_training_table()
        )
    leaderboard_df = ranked_df.selectExpr(
        "* EXCEPT (is_best, is_worst)", "is_best AND NOT is_baseline AS is_stored"
    )
    return workspace.report("selection", "leaderboard").replace(leaderboard_df)


def _rank_tuned_models(
    spark: SparkSession,
    tuned_models: Mapping[str, TunedModel],
    validation_metrics: Mapping[str, Row],
    settings: Settings,
) -> DataFrame:
    metrics = [
        settings.primary_metric,
        *(metric for metric in METRICS if metric != settings.primary_metric),
    ]

    def build_row(kind: str) -> tuple:
        search = tuned_models[kind].search
        values = (
            (
                search.best[f"{metric}_mean"]
                if search
                else validation_metrics[kind][metric]
            )
            for metric in metrics
        )
        metric_source = "cv" if search else "validation"
        return (
            kind,
            kind in settings.baselines,
            metric_source,
            *values,
            json.dumps(tuned_models[kind].model.parameters),
        )

    metric_columns = ", ".join(f"{metric} double" for metric in metrics)
    schema = f"model string, is_baseline boolean, metric_source string, {metric_columns}, params string"
    return rank_models(
        create_small_dataframe(spark, map(build_row, tuned_models), schema),
        len(tuned_models),
        settings.primary_metric,
    )
