"""Exploratory reports on the applicants and their model features."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.credit.features import APPLICANT_KEY, LABEL, enrich_train_and_test
from tabrisk.functions import sql
from tabrisk.operators import profiling
from tabrisk.operators.frames import get_numeric_columns, union_all
from tabrisk.operators.ordering import take_top_n
from tabrisk.operators.quantiles import estimate_quantiles
from tabrisk.plans import profile
from tabrisk.plans.profile import get_feature_columns
from tabrisk.queries.common import (
    read_applicants,
    build_enriched_applicants,
    prepare_workspace,
)
from tabrisk.runtime import checkpoint, run_concurrently, materialize
from tabrisk.sources.tables import ParquetInputs, read_table

SKETCHED_COLUMNS = {
    "installments_payments": ["amt_payment", "days_entry_payment"],
    "previous_applications": ["amt_down_payment"],
    "bureau": ["days_credit_update"],
}
SKETCHED_PERCENTILES = [1, 25, 50, 75, 90, 99]


def _load_analysis_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.build_analysis_matrix(
        materialize(build_enriched_applicants(spark, data_dir))
    )


def _load_unimputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.clean_without_imputation(
        materialize(build_enriched_applicants(spark, data_dir))
    )


def profile_training_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the training table and its full profile, and return all profile metrics."""
    return profile.combine_report_metrics(
        profile.profile_training_table(prepare_workspace(spark, data_dir, output))
    )


def preview_features(
    spark: SparkSession, data_dir: str, size: int = profile.PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``size`` applicants with all model features, cleaned and encoded using the full table."""
    return take_top_n(_load_analysis_matrix(spark, data_dir), [APPLICANT_KEY], size)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each model feature."""
    matrix = checkpoint(_load_analysis_matrix(spark, data_dir))
    return profiling.describe(matrix, get_feature_columns(matrix))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by missing rate before imputation."""
    unimputed_df = _load_unimputed_features(spark, data_dir)
    return profiling.missing_profile(unimputed_df, get_feature_columns(unimputed_df))


def missing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missingness correlations between the features with the highest missing rates."""
    return profile.compute_missing_correlations(
        _load_unimputed_features(spark, data_dir)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairwise correlations between model features, suitable for a heatmap."""
    matrix = checkpoint(_load_analysis_matrix(spark, data_dir))
    return profiling.correlations(matrix, get_feature_columns(matrix))


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of model features that are strongly but not perfectly correlated."""
    matrix = checkpoint(_load_analysis_matrix(spark, data_dir))
    return profiling.strong_correlations(matrix, get_feature_columns(matrix))


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten model features most correlated with loan default."""
    matrix = checkpoint(_load_analysis_matrix(spark, data_dir))
    return profiling.label_correlation(matrix, get_feature_columns(matrix), LABEL)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applicants in each class (defaulted or repaid)."""
    return profiling.class_balance(
        read_applicants(spark, data_dir), LABEL, profile.CLASS_NAMES
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the key model features, with their tails trimmed."""
    return profiling.histograms(
        _load_analysis_matrix(spark, data_dir), profile.HISTOGRAMS
    )


def batch_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missing rates and means between the new batch and the training table to detect drift before scoring."""
    train, new_batch = enrich_train_and_test(ParquetInputs(spark, data_dir))
    train_df, new_df = run_concurrently(
        spark,
        lambda: profile.clean_without_imputation(train.rows),
        lambda: profile.clean_without_imputation(new_batch.rows),
    )
    return profiling.compute_feature_drift(
        train_df, new_df, get_numeric_columns(train_df, get_feature_columns(train_df))
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles, caps and clipping bounds for the largest history tables, in one pass per table."""
    probabilities = [percentile / 100 for percentile in SKETCHED_PERCENTILES]
    quantiles_df = union_all(
        estimate_quantiles(
            read_table(spark, data_dir, table), columns, probabilities, rank_error
        )
        for table, columns in SKETCHED_COLUMNS.items()
    )
    exploded_df = quantiles_df.selectExpr(
        "*",
        f"posexplode({sql.array(map(str, SKETCHED_PERCENTILES))}) AS (position, pct)",
    )
    return exploded_df.selectExpr(
        "feature", "pct", "n_values", "estimates[position] AS estimate"
    )
