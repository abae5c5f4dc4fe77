"""Queries that apply the default cleaning rules to the enriched table, or run a single cleaning stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.credit.features import (
    APPLICANT_KEY,
    CREDIT_KEY,
    LABEL,
    UNKNOWN_DAYS_SENTINEL,
    enrich_train_and_test,
)
from tabrisk.credit.recipe import CLEANING
from tabrisk.models.storage import load_fitted, save_fitted
from tabrisk.operators import cleaning
from tabrisk.operators.cleaning import Cleaner, CleaningRules, clean
from tabrisk.operators.frames import select_existing_columns
from tabrisk.operators.imputation import impute, missing_text_to_null
from tabrisk.queries.common import (
    build_enriched_applicants,
    open_workspace,
    materialize_applicants,
)
from tabrisk.runtime import materialize
from tabrisk.sources.store import StoredOutput
from tabrisk.sources.tables import ParquetInputs, read_table

# A representative subset of the 70 cleaned features, with at least one for each rule type.
CLEANED_OVERVIEW = """
    sk_id_curr target code_gender flag_own_car amt_credit amt_annuity days_employed occupation_type name_housing_type
    cnt_fam_members organization_type ext_source_1 days_last_phone_change hour_appr_process_start own_car_age
    apartments_avg credit_active_cnt_sum days_credit_update_min credit_type_consumer_sum credit_type_not_consumer_sum
    oldest_balance_month_min amt_down_payment_mean cnt_contstatus_refused_sum top_goods_category
    balance_limit_ratio_mean payment_diff_std late_days_max sk_dpd_def_max months_balance_min months_balance_count
    name_family_status_married income_per_year_employed
""".split()

MONEY_COLUMNS = ["amt_income_total", "amt_credit", "amt_annuity"]

FORM_RULES = CleaningRules(
    keep=["code_gender", "occupation_type", "days_employed", *MONEY_COLUMNS],
    replacements={"days_employed": {UNKNOWN_DAYS_SENTINEL: None}},
    fills={
        "code_gender": "drop",
        "days_employed": "mean",
        "occupation_type": "Unknown",
        "amt_annuity": "$0",
        "amt_credit": "mean",
    },
    money=MONEY_COLUMNS,
    rare={"occupation_type": (1, "Other")},
    casts={"days_employed": "int"},
    clips={"amt_income_total": (1, 99)},
)


def clean_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: CleaningRules = CLEANING,
) -> DataFrame:
    """Map, impute, cast and clip the 70 applicant features, write the result and return the overview columns."""
    cleaned_df = clean(
        materialize(build_enriched_applicants(spark, data_dir)),
        rules,
        APPLICANT_KEY,
        LABEL,
    )
    return select_existing_columns(
        open_workspace(spark, output).table("cleaned_features").replace(cleaned_df),
        CLEANED_OVERVIEW,
    )


def clean_keep_missing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``clean_features`` without imputing or casting, so that missing values can be analysed."""
    return clean_features(spark, data_dir, output, CLEANING.keeping_gaps())


def clean_with_frozen_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save cleaning statistics on the training table, then reload them to clean the new batch."""
    workspace = open_workspace(spark, output)
    train, test = enrich_train_and_test(ParquetInputs(spark, data_dir), frozen=True)
    statistics_output = StoredOutput(spark, f"{workspace.root}/cleaning_statistics")
    with statistics_output.publish(
        typical_days_employed=train.typical_days_employed
    ) as version:
        save_fitted(
            spark, Cleaner.fit(train.rows, CLEANING, APPLICANT_KEY, LABEL), version.path
        )
    cleaned_df = load_fitted(spark, statistics_output.current().path).transform(
        test.rows
    )
    return select_existing_columns(
        workspace.table("cleaned_features").replace(cleaned_df), CLEANED_OVERVIEW
    )


def clean_forms(
    spark: SparkSession, data_dir: str, rules: CleaningRules = FORM_RULES
) -> DataFrame:
    """Apply all seven cleaning stages to the manually entered application forms."""
    return clean(read_table(spark, data_dir, "application_forms"), rules, APPLICANT_KEY)


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map form codes using replacements (unmapped values pass through) and a lookup (unmapped values become null)."""
    rules = CleaningRules(
        keep=["code_gender", "flag_own_car", "days_employed", "gender_lookup"],
        replacements={**CLEANING.lookups, **CLEANING.replacements},
        lookups={"gender_lookup": CLEANING.lookups["code_gender"]},
    )
    forms_df = read_table(spark, data_dir, "application_forms")
    return clean(
        forms_df.withColumn("gender_lookup", F.col("code_gender")), rules, APPLICANT_KEY
    )


def impute_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply imputation rules in order. Dropping rows changes the statistics used by subsequent rules."""
    rules = {
        "amt_annuity": "mean",
        "ext_source_3": "drop",
        "amt_req_credit_bureau_year": "mean",
        "apartments_avg": "median",
        "occupation_type": "mode",
        "ext_source_1": -1,
    }
    return impute(materialize_applicants(spark, data_dir, *rules), rules, APPLICANT_KEY)


def impute_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ``occupation_type`` and ``ext_source_1`` by sampling from their observed values."""
    rules = {"occupation_type": "prior", "ext_source_1": "prior"}
    flagged_df = missing_text_to_null(
        materialize_applicants(spark, data_dir, *rules)
    ).selectExpr(
        APPLICANT_KEY,
        *rules,
        "occupation_type IS NULL AS occupation_was_missing",
        "ext_source_1 IS NULL AS ext_source_1_was_missing",
    )
    return impute(flagged_df, rules, APPLICANT_KEY)


def merge_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rare ``occupation_type`` and ``organization_type`` categories into 'Other'."""
    rules = CleaningRules(
        rare={"occupation_type": (0.75, "Other"), "organization_type": (1, "Other")}
    )
    return clean(
        materialize_applicants(spark, data_dir, *rules.rare).drop(LABEL),
        rules,
        APPLICANT_KEY,
    )


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually entered monetary amounts in the application forms as numbers."""
    forms_df = read_table(spark, data_dir, "application_forms")
    return cleaning.parse_money_columns(
        forms_df.select(APPLICANT_KEY, *MONEY_COLUMNS), MONEY_COLUMNS
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast selected credit bureau columns, covering all four supported types."""
    casts = {
        "amt_credit_sum_debt": "int",
        "days_credit": "float",
        "days_credit_update": "str",
        "credit_day_overdue": "bool",
        "credit_type": "bool",
    }
    return cleaning.coerce_types(
        read_table(spark, data_dir, "bureau").select(CREDIT_KEY, *casts), casts
    )


def clip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorise the credit bureau day-count and debt columns at exact percentiles."""
    clips = {
        "days_credit_update": (1, 99),
        "amt_credit_sum_debt": (1, 99),
        "days_credit_enddate": (None, 99),
    }
    return clean(
        read_table(spark, data_dir, "bureau"),
        CleaningRules(keep=list(clips), clips=clips),
        CREDIT_KEY,
    )


def trim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop applicants whose ``ext_source_2`` is missing or outside the 0.01 to 0.999 quantile range."""
    return cleaning.trim_quantiles(
        materialize_applicants(spark, data_dir, "ext_source_2"),
        "ext_source_2",
        0.01,
        0.999,
    )
