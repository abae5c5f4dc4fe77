"""Queries that fit encoders on the training applications and apply them to the new batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.credit.features import APPLICANT_KEY, LABEL, enrich_train_and_test
from tabrisk.credit.recipe import DEFAULT_SETTINGS
from tabrisk.functions.scalars import array_literal
from tabrisk.models.preparation import Preparation, clean_batch
from tabrisk.operators.encoding import (
    Encoder,
    EncodingRules,
    FrequencyEncoder,
    OrdinalEncoder,
    QuantileBinner,
    SparseOneHotEncoder,
    StandardScaler,
    TableEncoder,
    TargetEncoder,
)
from tabrisk.operators.frames import unpivot_features, union_all
from tabrisk.operators.sampling import assign_folds
from tabrisk.queries.common import (
    read_applicants,
    open_workspace,
    materialize_applicants,
)
from tabrisk.runtime import run_concurrently
from tabrisk.sources.tables import ParquetInputs, read_table

CATEGORIES = ["occupation_type", "organization_type", "name_housing_type"]

ALL_ENCODERS = EncodingRules(
    scale=["amt_credit"],
    one_hot=["name_housing_type"],
    frequency=["organization_type"],
    target=["occupation_type"],
    ordinal=["hour_appr_process_start"],
    bins=["amt_income_total"],
)


def _encode_new_batch(
    spark: SparkSession, data_dir: str, encoder: Encoder
) -> DataFrame:
    return encoder.transform(read_table(spark, data_dir, "new_applications")).select(
        APPLICANT_KEY, *encoder.outputs
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both batches' feature matrix and return it in long format. Encoders are fit on training data only."""
    enriched_train, enriched_new = enrich_train_and_test(ParquetInputs(spark, data_dir))
    (preparation, train_matrix), cleaned_new_df = run_concurrently(
        spark,
        lambda: Preparation.fit_transform(enriched_train.rows, DEFAULT_SETTINGS),
        lambda: clean_batch(enriched_new.rows, DEFAULT_SETTINGS),
    )
    batches = {
        "train": train_matrix,
        "new": preparation.encoder.transform(cleaned_new_df),
    }
    wide_df = union_all(
        matrix.withColumn("batch", F.lit(batch)) for batch, matrix in batches.items()
    )
    stored_df = open_workspace(spark, output).table("feature_matrix").replace(wide_df)
    return unpivot_features(
        stored_df, ["batch", APPLICANT_KEY], preparation.encoder.features
    ).drop("feature_no")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize income, credit, age and ``ext_source_1`` with the training mean and standard deviation."""
    columns = ["amt_income_total", "amt_credit", "days_birth", "ext_source_1"]
    return _encode_new_batch(
        spark,
        data_dir,
        StandardScaler.fit(read_applicants(spark, data_dir, *columns), columns),
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode housing type and family status, with one row per new applicant and training category."""
    columns = ["name_housing_type", "name_family_status"]
    encoder = SparseOneHotEncoder.fit(
        read_table(spark, data_dir, "applications"), columns, APPLICANT_KEY
    )
    return encoder.indicators(read_table(spark, data_dir, "new_applications"))


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode occupation, organization and housing type as their relative frequency in the training data."""
    encoder = FrequencyEncoder.fit(
        materialize_applicants(spark, data_dir, *CATEGORIES), CATEGORIES, APPLICANT_KEY
    )
    return _encode_new_batch(spark, data_dir, encoder)


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode occupation, organization and housing type as their smoothed default rate in the training data."""
    encoder = TargetEncoder.fit(
        materialize_applicants(spark, data_dir, *CATEGORIES),
        CATEGORIES,
        APPLICANT_KEY,
        LABEL,
    )
    return _encode_new_batch(spark, data_dir, encoder)


def target_encode_crossfit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each training row out of fold, using statistics from the other four folds."""
    train_df = materialize_applicants(spark, data_dir, *CATEGORIES)
    folds = assign_folds(train_df, APPLICANT_KEY, LABEL)
    encoder = TargetEncoder.fit(train_df, CATEGORIES, APPLICANT_KEY, LABEL, folds)
    return encoder.transform(train_df, folds).select(
        APPLICANT_KEY, LABEL, folds.number.alias("fold"), *encoder.outputs
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode organization type and application hour as their index in the sorted training vocabulary."""
    columns = ["organization_type", "hour_appr_process_start"]
    encoder = OrdinalEncoder.fit(
        read_table(spark, data_dir, "applications"), columns, APPLICANT_KEY
    )
    return _encode_new_batch(spark, data_dir, encoder)


def quantile_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin income, ``ext_source_2`` and family size by their exact training quintiles."""
    columns = ["amt_income_total", "ext_source_2", "cnt_fam_members"]
    return _encode_new_batch(
        spark,
        data_dir,
        QuantileBinner.fit(materialize_applicants(spark, data_dir, *columns), columns),
    )


def approx_quantile_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin credit, annuity and ``ext_source_2`` by approximate training quintiles and include the bin edges."""
    columns = ["amt_credit", "amt_annuity", "ext_source_2"]
    binner = QuantileBinner.estimate(
        read_applicants(spark, data_dir, *columns), columns
    )
    binned_df = binner.transform(read_table(spark, data_dir, "new_applications"))
    padded_edges = [[None, *(edges or []), None] for (edges,) in binner.edges.values()]
    edges = array_literal(padded_edges, "array<array<double>>")[F.col("feature_no")]
    bin_no = F.col("bins")[F.col("feature_no")]
    return unpivot_features(
        binned_df.withColumn("bins", F.array(*binner.outputs)),
        [APPLICANT_KEY, "bins"],
        columns,
    ).select(
        APPLICANT_KEY,
        "feature",
        "feature_value",
        bin_no.alias("bin_no"),
        edges[bin_no].alias("lower_edge"),
        edges[bin_no + 1].alias("upper_edge"),
    )


def encode_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: EncodingRules = ALL_ENCODERS,
) -> DataFrame:
    """Write the encoded new batch and return it in long format. Defaults to six encoders and two passthrough columns."""
    columns = dict.fromkeys([*rules.routed, "days_birth", "ext_source_2"])
    encoder = TableEncoder.fit(
        materialize_applicants(spark, data_dir, *columns), rules, APPLICANT_KEY, LABEL
    )
    wide_df = encoder.transform(read_table(spark, data_dir, "new_applications"))
    stored_df = open_workspace(spark, output).table("encoded_table").replace(wide_df)
    return unpivot_features(
        stored_df, [APPLICANT_KEY], encoder.features, encoder.feature_labels
    )
