"""Splitting, fold assignment, sampling, nearest-neighbour search and class rebalancing of the applicants."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.credit.features import APPLICANT_KEY, LABEL
from tabrisk.credit.recipe import DEFAULT_SETTINGS
from tabrisk.functions.draws import DEFAULT_SEED
from tabrisk.models.preparation import Preparation, PreparedTable
from tabrisk.operators import oversampling, sampling
from tabrisk.operators.frames import select_existing_columns
from tabrisk.operators.neighbors import to_points, nearest_neighbors, unpack_point_exprs
from tabrisk.operators.oversampling import SMOTE_NEIGHBORS
from tabrisk.queries.common import (
    read_applicants,
    build_enriched_applicants,
    open_workspace,
    materialize_applicants,
)
from tabrisk.runtime import checkpoint, materialize
from tabrisk.sources.tables import read_table

RESAMPLING_RATIO = DEFAULT_SETTINGS.resampling.ratio

# Low-dimensional feature set used for exact nearest-neighbour search.
LOAN_FEATURES = [
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "days_registration",
    "days_id_publish",
]

# A representative subset of the 70 matrix columns: target-encoded features and passthrough features from every source.
MATRIX_OVERVIEW = [f"targ__{name}" for name in DEFAULT_SETTINGS.encoding.target] + [
    f"remainder__{name}" for name in """
        code_gender flag_own_car amt_income_total amt_credit amt_annuity days_birth days_employed cnt_fam_members
        ext_source_1 ext_source_2 ext_source_3 own_car_age credit_active_cnt_sum days_credit_update_min
        oldest_balance_month_min amt_down_payment_mean balance_limit_ratio_mean payment_diff_std late_days_max
        months_balance_count overfinance_amount expected_term
    """.split()
]

_NEIGHBOR_COLUMNS = [f"id AS {APPLICANT_KEY}", "neighbor_no", "neighbor_id", "distance"]


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign applicants to a random 80/20 train/validation split with exact class proportions."""
    return sampling.stratified_split(
        materialize_applicants(spark, data_dir), APPLICANT_KEY, LABEL
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each applicant to one of five stratified folds."""
    return sampling.stratified_folds(
        materialize_applicants(spark, data_dir), APPLICANT_KEY, LABEL
    )


def sample_rows(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of applications. IDs are sampled first to avoid shuffling wide rows."""
    sampled_ids = sampling.sample_rows(
        read_applicants(spark, data_dir).select(APPLICANT_KEY),
        APPLICANT_KEY,
        size,
        seed,
    )
    return (
        read_table(spark, data_dir, "applications")
        .join(sampled_ids, APPLICANT_KEY, "left_semi")
        .distinct()
    )


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the majority class, reporting which applicants are kept and their balanced class weights."""
    return sampling.undersample(
        materialize_applicants(spark, data_dir), APPLICANT_KEY, LABEL, RESAMPLING_RATIO
    )


def _load_loan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_points(
        read_applicants(spark, data_dir, *LOAN_FEATURES),
        APPLICANT_KEY,
        LABEL,
        LOAN_FEATURES,
    )


def _load_matrix_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    preparation, matrix = Preparation.fit_transform(
        materialize(build_enriched_applicants(spark, data_dir)), DEFAULT_SETTINGS
    )
    features = preparation.encoder.features
    return materialize(to_points(matrix, APPLICANT_KEY, LABEL, features)), features


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each defaulter's five exact nearest neighbours among the other defaulters."""
    defaulters = _load_loan_points(spark, data_dir).filter("label = 1")
    return nearest_neighbors(defaulters, SMOTE_NEIGHBORS).selectExpr(*_NEIGHBOR_COLUMNS)


def approx_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each applicant's five approximate nearest neighbours in the full feature matrix."""
    points, _ = _load_matrix_points(spark, data_dir)
    return nearest_neighbors(points, SMOTE_NEIGHBORS, approximate=True).selectExpr(
        *_NEIGHBOR_COLUMNS
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic defaulters with SMOTE to raise the class ratio to ``RESAMPLING_RATIO``."""
    return oversampling.generate_smote_samples(
        checkpoint(_load_loan_points(spark, data_dir)), RESAMPLING_RATIO
    ).selectExpr(
        "synthetic_no",
        f"1L AS {LABEL}",
        "base_id",
        "neighbor_id",
        "gap",
        *unpack_point_exprs(LOAN_FEATURES),
    )


def enn_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag applicants whose three exact nearest neighbours all share their label (edited nearest neighbours)."""
    flagged_df = oversampling.with_enn_flags(
        checkpoint(_load_loan_points(spark, data_dir))
    )
    return flagged_df.selectExpr(
        f"id AS {APPLICANT_KEY}", f"label AS {LABEL}", "n_agreeing", "kept"
    )


def oversample_and_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply SMOTE-ENN to the full matrix and return each row's flags. Save the retained rows with all features."""
    points, features = _load_matrix_points(spark, data_dir)
    flagged_df = materialize(
        oversampling.apply_smote_enn(points, RESAMPLING_RATIO).withColumnRenamed(
            "label", LABEL
        )
    )
    resampled_df = flagged_df.filter("kept").selectExpr(
        "is_synthetic", "row_no", LABEL, *unpack_point_exprs(features)
    )
    open_workspace(spark, output).table("resampled_matrix").replace(resampled_df)
    return flagged_df.select(
        "is_synthetic", "row_no", LABEL, "base_id", "neighbor_id", "gap", "kept"
    )


def balanced_training_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the cleaned, cross-fitted training matrix with undersampling flags and class weights. Return an overview."""
    prepared = PreparedTable.fit(
        materialize(build_enriched_applicants(spark, data_dir)), DEFAULT_SETTINGS
    )
    keep_mask, (class_sizes,) = sampling.build_undersample_mask(
        prepared.labels, APPLICANT_KEY, LABEL, RESAMPLING_RATIO
    )
    sampling_columns = {
        "fold": prepared.folds.number,
        "kept": keep_mask,
        "class_weight": class_sizes.balanced_weight(LABEL),
    }
    matrix = prepared.cross_fitted_matrix().withColumns(sampling_columns)
    saved_df = open_workspace(spark, output).table("training_matrix").replace(matrix)
    return select_existing_columns(
        saved_df, [APPLICANT_KEY, LABEL, *sampling_columns, *MATRIX_OVERVIEW]
    )
