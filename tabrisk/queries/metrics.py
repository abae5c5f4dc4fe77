"""Evaluation metrics and curves for the three external scores. Lower scores are riskier, so risk is ``1 - score``."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.credit.features import LABEL, EXTERNAL_SCORE_COLUMNS
from tabrisk.operators import metrics
from tabrisk.operators.frames import unpivot_features
from tabrisk.queries.common import read_applicants


def _risk_scores(df: DataFrame) -> DataFrame:
    long_df = unpivot_features(
        df, [LABEL], [name for name in EXTERNAL_SCORE_COLUMNS if name in df.columns]
    )
    return long_df.selectExpr(
        "feature AS model", LABEL, "1 - feature_value AS score"
    ).dropna()


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1, precision, recall and exact ROC AUC for ``ext_source_3``."""
    return metrics.classification_metrics(
        _risk_scores(read_applicants(spark, data_dir, "ext_source_3")), LABEL
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicants by actual class and the class predicted by ``ext_source_3``."""
    return metrics.confusion_matrix(
        _risk_scores(read_applicants(spark, data_dir, "ext_source_3")), LABEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for ``ext_source_2``."""
    return metrics.roc_curve(
        _risk_scores(read_applicants(spark, data_dir, "ext_source_2")), LABEL
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve for ``ext_source_2``."""
    return metrics.pr_curve(
        _risk_scores(read_applicants(spark, data_dir, "ext_source_2")), LABEL
    )


def score_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the external scores by ROC AUC on applicants who have all three."""
    scores_df = _risk_scores(
        read_applicants(spark, data_dir, *EXTERNAL_SCORE_COLUMNS).dropna()
    )
    return metrics.rank_models(
        metrics.compare_models(scores_df, LABEL, EXTERNAL_SCORE_COLUMNS),
        len(EXTERNAL_SCORE_COLUMNS),
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each external score's ROC AUC to within 0.002, using sketches built in a single pass."""
    return metrics.estimate_roc_auc(
        _risk_scores(read_applicants(spark, data_dir, *EXTERNAL_SCORE_COLUMNS)),
        LABEL,
        EXTERNAL_SCORE_COLUMNS,
    )
