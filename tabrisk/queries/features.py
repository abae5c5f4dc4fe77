"""Queries for the credit history aggregates and the enriched applicant table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabrisk.credit import features
from tabrisk.credit.features import APPLICANT_KEY, CREDIT_KEY
from tabrisk.operators.frames import select_existing_columns
from tabrisk.operators.rollup import STATISTICS, Rollup
from tabrisk.queries.common import build_enriched_applicants, open_workspace
from tabrisk.sources.tables import read_table

# A subset of the 77 enriched columns: a few from the application and each history table, plus all derived features.
ENRICHED_OVERVIEW = """
    sk_id_curr target occupation_type organization_type name_family_status days_employed
    amt_income_total amt_credit amt_annuity amt_goods_price
    credit_active_cnt_sum amt_credit_sum_debt_std credit_day_overdue_max ever_c_mean
    amt_down_payment_mean yield_score_mean nflag_insured_on_approval_mean cnt_payment_mean top_goods_category
    amt_balance_mean balance_limit_ratio_mean payment_diff_std amt_payment_sum sk_dpd_mean months_balance_count
    name_family_status_married overfinance_amount expected_term est_total_repaid profit_amount income_per_year_employed
""".split()


def applicant_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the applicants with five history rollups and six derived features, and return the overview columns."""
    stored_df = (
        open_workspace(spark, output)
        .table("applicant_features")
        .replace(build_enriched_applicants(spark, data_dir))
    )
    return select_existing_columns(stored_df, ENRICHED_OVERVIEW)


def bureau_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bureau credit's earliest balance month and whether it was ever reported closed."""
    bureau_df = read_table(spark, data_dir, "bureau")
    balance_df = read_table(spark, data_dir, "bureau_balance")
    return features.join_credit_history(
        bureau_df.select(CREDIT_KEY, APPLICANT_KEY), balance_df
    )


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's credit bureau records from other lenders."""
    bureau_df = read_table(spark, data_dir, "bureau")
    balance_df = read_table(spark, data_dir, "bureau_balance")
    return features.bureau_features(bureau_df, balance_df)


def previous_application_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield score, requested-to-offered ratio, capped down payment and status flags per previous application."""
    return features.add_previous_application_metrics(
        read_table(spark, data_dir, "previous_applications")
    ).select(
        "sk_id_prev",
        APPLICANT_KEY,
        "yield_score",
        "application_ratio",
        "amt_down_payment",
        "cnt_contstatus_approved",
        "cnt_contstatus_refused",
        "cnt_contstatus_canceled",
    )


def top_goods_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent goods category in each applicant's previous applications."""
    return features.top_goods_category(
        read_table(spark, data_dir, "previous_applications")
    )


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's previous applications with this lender."""
    return features.previous_application_features(
        read_table(spark, data_dir, "previous_applications")
    )


def card_statement_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit utilization and the amount paid above the minimum for each card statement."""
    metrics_df = features.card_statement_measures(
        read_table(spark, data_dir, "credit_card_balance")
    )
    return metrics_df.select(
        "sk_id_prev",
        APPLICANT_KEY,
        "months_balance",
        "balance_limit_ratio",
        "payment_over_min",
    )


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit card limits, balances and utilization per applicant."""
    return features.card_features(read_table(spark, data_dir, "credit_card_balance"))


def payment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount paid minus the amount due, and the days late, for each payment."""
    metrics_df = features.payment_measures(
        read_table(spark, data_dir, "installments_payments")
    )
    return metrics_df.select(
        "sk_id_prev",
        APPLICANT_KEY,
        "num_instalment_number",
        "payment_diff",
        "late_days",
    )


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment shortfalls, days late and total amount paid per applicant."""
    return features.installment_features(
        read_table(spark, data_dir, "installments_payments")
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate days past due and history length on point-of-sale and cash loans per applicant."""
    return features.pos_cash_features(read_table(spark, data_dir, "pos_cash_balance"))


def loan_payment_rollup(
    spark: SparkSession,
    data_dir: str,
    key: str = "sk_id_prev",
    columns: Sequence[str] = ("amt_instalment", "amt_payment"),
    statistics: Sequence[str] = STATISTICS,
) -> DataFrame:
    """Aggregate the payment history by ``key``. Defaults to the amounts due and paid per loan."""
    return Rollup(key, dict.fromkeys(columns, statistics)).apply(
        read_table(spark, data_dir, "installments_payments")
    )
