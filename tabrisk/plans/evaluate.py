"""Model evaluation reports: cross-validation, validation metrics, ROC and PR curves, and feature importance."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tabrisk.credit.recipe import DEFAULT_SETTINGS
from tabrisk.models.search import SearchResult
from tabrisk.models.settings import Settings
from tabrisk.operators import metrics
from tabrisk.operators.frames import create_small_dataframe
from tabrisk.plans.train import tune_for_validation
from tabrisk.plans.workspace import TrainingTable, Workspace
from tabrisk.runtime import run_concurrently


def evaluate_model(
    workspace: Workspace, kind: str, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Tune the given model type, score the validation split, and write all reports under ``reports/<kind>``.

    ``summary`` lists each metric's cross-validation mean and standard deviation alongside its validation value.
    Curves are skipped for baselines, and feature importance is computed only for tree models.
    """
    table = workspace.load_training_table()
    label = settings.label
    tuned, validation_matrix = tune_for_validation(workspace, [kind], settings)
    model = tuned[kind].model
    search = tuned[kind].search
    predictions_df = model.score_matrix(validation_matrix).select(
        settings.key, label, "score", "prediction"
    )
    scores_df = workspace.report(kind, "validation_scores").replace(predictions_df)

    builders: dict[str, Callable[[], DataFrame]] = {
        "summary": lambda: _build_metrics_summary(table, scores_df, search, settings)
    }
    if kind not in settings.baselines:
        builders["confusion_matrix"] = lambda: metrics.confusion_matrix(
            scores_df, label, settings.threshold
        )
        builders["roc_curve"] = lambda: metrics.roc_curve(scores_df, label)
        builders["pr_curve"] = lambda: metrics.pr_curve(scores_df, label)
    if model.is_explainable:
        builders["feature_importance"] = lambda: model.feature_importance(
            validation_matrix
        )
    return {"validation_scores": scores_df, **workspace.build_reports(kind, builders)}


def _build_metrics_summary(
    table: TrainingTable,
    scores_df: DataFrame,
    search: SearchResult | None,
    settings: Settings,
) -> DataFrame:
    metrics_df = metrics.classification_metrics(
        scores_df, settings.label, threshold=settings.threshold
    )
    (validation_metrics,), *split_sizes = run_concurrently(
        scores_df.sparkSession,
        metrics_df.collect,
        table.train.count,
        table.validation.count,
    )
    best = search.best.asDict() if search else {}
    return create_small_dataframe(
        scores_df.sparkSession,
        [
            (
                name,
                best.get(f"{name}_mean"),
                best.get(f"{name}_std"),
                validation_metrics[name],
                *split_sizes,
            )
            for name in metrics.METRICS
        ],
        "metric string, cv_mean double, cv_std double, validation_value double, n_train long, n_validation long",
    )
