"""Error analysis: identify and explain misclassified applicants in the training split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.draws import DEFAULT_SEED
from tabrisk.functions.scalars import lookup
from tabrisk.models.risk_model import RiskModel
from tabrisk.operators.ordering import take_top_n
from tabrisk.operators.sampling import sample_rows
from tabrisk.plans.profile import with_analysis_names
from tabrisk.plans.workspace import Workspace
from tabrisk.runtime import checkpoint

SAMPLE_ROWS = 5


def diagnose_errors(
    workspace: Workspace, model: RiskModel, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Score the training split with a model fitted on it, and write the reports under ``reports/errors``.

    ``wrong_rows`` contains every misclassified applicant with all features and readable labels, and ``wrong_sample``
    is a small sample of them. ``first_wrong_explained`` has the feature contributions for the one with the lowest ID.
    """
    key, label = model.key, model.label
    scored_df = checkpoint(
        model.score(workspace.load_training_table().train, frozen=True)
    )
    misclassified_df = scored_df.filter(F.col("prediction") != F.col(label))
    class_names = {0: f"Not {label.upper()}", 1: label.capitalize()}
    report_df = with_analysis_names(
        misclassified_df.select(
            key,
            "score",
            lookup(F.col(label), class_names).alias("actual"),
            lookup(F.col("prediction"), class_names).alias("predicted"),
            *model.features,
        )
    )
    builders = {
        "training_scores": lambda: scored_df.select(key, label, "score", "prediction"),
        "wrong_rows": lambda: report_df,
        "wrong_sample": lambda: sample_rows(report_df, key, SAMPLE_ROWS, seed),
    }
    if model.is_explainable:
        first_misclassified_df = take_top_n(
            misclassified_df.drop("score", "prediction"), [key], 1
        )
        builders["first_wrong_explained"] = lambda: model.explain(
            first_misclassified_df
        )
    return workspace.build_reports("errors", builders)
