"""Applicant features: five credit history aggregations and six derived features."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.scalars import (
    clip,
    not_equals_flag,
    equals_flag,
    finite_or_null,
    lookup,
    ratio,
)
from tabrisk.operators.frames import union_all
from tabrisk.operators.lookup import KeyFilter
from tabrisk.operators.quantiles import exact_quantile
from tabrisk.operators.rollup import Rollup, join_rollups, most_frequent_category
from tabrisk.runtime import run_concurrently, materialize
from tabrisk.sources.tables import Inputs

APPLICANT_KEY = "sk_id_curr"
CREDIT_KEY = "sk_id_bureau"
LABEL = "target"

# Credit scores from external agencies, ranging from 0 to 1. Lower means higher risk.
EXTERNAL_SCORE_COLUMNS = ["ext_source_1", "ext_source_2", "ext_source_3"]

UNKNOWN_DAYS_SENTINEL = 365243
DAYS_PER_YEAR = 365
DOWN_PAYMENT_CAP_QUANTILE = 0.90

# Ordinal encoding of the interest rate bands of previous loans, from unknown to highest.
YIELD_SCORES = {"XNA": 0, "low_action": 1, "low_normal": 2, "middle": 3, "high": 4}

# Per-applicant aggregations for each history table.
BUREAU_ROLLUP = Rollup(
    APPLICANT_KEY,
    {
        "credit_closed_cnt": ["sum"],
        "credit_active_cnt": ["sum"],
        "days_credit": ["mean"],
        "days_credit_enddate": ["mean"],
        "days_enddate_fact": ["mean"],
        "amt_credit_sum": ["mean"],
        "amt_credit_sum_debt": ["mean", "std"],
        "amt_credit_sum_limit": ["mean"],
        "credit_type_consumer": ["sum"],
        "credit_type_not_consumer": ["sum"],
        "days_credit_update": ["min"],
        "credit_day_overdue": ["max"],
        "oldest_balance_month": ["min"],
        "ever_c": ["mean"],
    },
)
PREVIOUS_APPLICATION_ROLLUP = Rollup(
    APPLICANT_KEY,
    {
        "amt_down_payment": ["mean"],
        "cnt_contstatus_approved": ["sum"],
        "cnt_contstatus_refused": ["sum"],
        "cnt_contstatus_canceled": ["sum"],
        "yield_score": ["mean"],
        "nflag_insured_on_approval": ["mean"],
        "amt_application": ["mean"],
        "application_ratio": ["mean"],
        "rate_down_payment": ["mean"],
        "cnt_payment": ["mean", "std"],
        "days_first_due": ["mean"],
    },
)
CARD_ROLLUP = Rollup(
    APPLICANT_KEY,
    {
        "amt_credit_limit_actual": ["mean"],
        "amt_balance": ["mean"],
        "cnt_instalment_mature_cum": ["max"],
        "balance_limit_ratio": ["mean"],
    },
)
INSTALLMENT_ROLLUP = Rollup(
    APPLICANT_KEY,
    {
        "payment_diff": ["mean", "std"],
        "late_days": ["mean", "max"],
        "amt_payment": ["sum"],
    },
)
POS_CASH_ROLLUP = Rollup(
    APPLICANT_KEY,
    {
        "sk_dpd": ["mean"],
        "sk_dpd_def": ["max"],
        "months_balance": ["min", "max", "count"],
    },
)

FEATURE_GROUPS = {
    "bureau_features": BUREAU_ROLLUP.feature_names,
    "previous_application_features": [
        *PREVIOUS_APPLICATION_ROLLUP.feature_names,
        "top_goods_category",
    ],
    "card_features": CARD_ROLLUP.feature_names,
    "installment_features": INSTALLMENT_ROLLUP.feature_names,
    "pos_cash_features": POS_CASH_ROLLUP.feature_names,
    "derived": [
        "name_family_status_married",
        "overfinance_amount",
        "expected_term",
        "est_total_repaid",
        "profit_amount",
        "income_per_year_employed",
    ],
}
ADDED_COLUMNS = [name for group in FEATURE_GROUPS.values() for name in group]
HISTORY_FEATURE_GROUPS = [group for group in FEATURE_GROUPS if group != "derived"]

# Returns the same aggregates as ``history_summaries``, possibly read from storage.
HistoryAggregator = Callable[[Inputs], list[DataFrame]]


def monthly_credit_states(bureau_balance: DataFrame) -> DataFrame:
    """Convert each monthly balance record to a partial aggregate for ``merge_credit_states``."""
    return bureau_balance.select(
        CREDIT_KEY,
        F.col("months_balance").alias("oldest_balance_month"),
        equals_flag("status", "C").alias("ever_c"),
    )


def merge_credit_states(states: DataFrame) -> DataFrame:
    """Return each credit's oldest reported month and whether it was ever reported closed. Duplicates have no effect."""
    return states.groupBy(CREDIT_KEY).agg(
        F.min("oldest_balance_month").alias("oldest_balance_month"),
        F.max("ever_c").alias("ever_c"),
    )


def join_credit_history(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Join each bureau credit to its monthly balance aggregates, which are null if it has no balance records."""
    return join_rollups(
        bureau, CREDIT_KEY, [merge_credit_states(monthly_credit_states(bureau_balance))]
    )


def bureau_features(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Compute 15 features of credits at other lenders, aggregating first by credit and then by applicant."""
    return BUREAU_ROLLUP.apply(
        add_credit_flags(join_credit_history(bureau, bureau_balance))
    )


def add_credit_flags(credits: DataFrame) -> DataFrame:
    """Add 0/1 flags for each bureau credit's status and type."""
    return credits.withColumns(
        {
            "credit_closed_cnt": equals_flag("credit_active", "Closed"),
            "credit_active_cnt": equals_flag("credit_active", "Active"),
            "credit_type_consumer": equals_flag("credit_type", "Consumer credit"),
            "credit_type_not_consumer": not_equals_flag(
                "credit_type", "Consumer credit"
            ),
        }
    )


def add_previous_application_metrics(previous_applications: DataFrame) -> DataFrame:
    """Add yield score, requested-to-offered ratio and status flags, and cap down payments at a global quantile."""
    cap = exact_quantile(
        previous_applications, "amt_down_payment", DOWN_PAYMENT_CAP_QUANTILE
    )
    return previous_applications.withColumns(
        {
            "yield_score": lookup(F.col("name_yield_group"), YIELD_SCORES),
            "application_ratio": ratio("amt_application", "amt_credit", default=1),
            "amt_down_payment": clip(F.col("amt_down_payment"), None, cap),
            "cnt_contstatus_approved": equals_flag("name_contract_status", "Approved"),
            "cnt_contstatus_refused": equals_flag("name_contract_status", "Refused"),
            "cnt_contstatus_canceled": equals_flag("name_contract_status", "Canceled"),
        }
    )


def top_goods_category(previous_applications: DataFrame) -> DataFrame:
    """Return each applicant's most frequent goods category and its count."""
    return most_frequent_category(
        previous_applications,
        APPLICANT_KEY,
        "name_goods_category",
        "top_goods_category",
    )


def previous_application_features(previous_applications: DataFrame) -> DataFrame:
    """Compute 13 features from previous applications at this lender."""
    aggregates = PREVIOUS_APPLICATION_ROLLUP.apply(
        add_previous_application_metrics(previous_applications)
    )
    return join_rollups(
        aggregates,
        APPLICANT_KEY,
        [top_goods_category(previous_applications).drop("n_rows")],
    )


def card_statement_measures(statements: DataFrame) -> DataFrame:
    """Add credit utilization and the amount paid above the minimum to each card statement."""
    return statements.withColumns(
        {
            "balance_limit_ratio": ratio("amt_balance", "amt_credit_limit_actual"),
            "payment_over_min": finite_or_null(
                F.col("amt_payment_current") - F.col("amt_inst_min_regularity")
            ),
        }
    )


def card_features(statements: DataFrame) -> DataFrame:
    """Compute four features covering credit card limits, balances and utilization."""
    return CARD_ROLLUP.apply(card_statement_measures(statements))


def payment_measures(payments: DataFrame) -> DataFrame:
    """Add the amount paid minus the amount due, and the number of days late, to each payment."""
    return payments.selectExpr(
        "*",
        "amt_payment - amt_instalment AS payment_diff",
        "days_entry_payment - days_instalment AS late_days",
    )


def installment_features(payments: DataFrame) -> DataFrame:
    """Compute five features covering payment shortfalls, days late and the total paid."""
    return INSTALLMENT_ROLLUP.apply(payment_measures(payments))


def pos_cash_features(pos_cash_balance: DataFrame) -> DataFrame:
    """Compute five features covering days past due and history length for point-of-sale and cash loans."""
    return POS_CASH_ROLLUP.apply(pos_cash_balance)


def history_summaries(inputs: Inputs) -> list[DataFrame]:
    """Aggregate the six history tables into five DataFrames, each with one row per applicant."""
    return run_concurrently(
        inputs.spark,
        lambda: bureau_features(inputs.read("bureau"), inputs.read("bureau_balance")),
        lambda: previous_application_features(
            inputs.read("previous_applications", repeatedly=True)
        ),
        lambda: card_features(inputs.read("credit_card_balance")),
        lambda: installment_features(inputs.read("installments_payments")),
        lambda: pos_cash_features(inputs.read("pos_cash_balance")),
    )


def median_days_employed(applications: DataFrame) -> float | None:
    """Return the median employment tenure in days, ignoring null and sentinel values."""
    valid_df = applications.filter(F.col("days_employed") != UNKNOWN_DAYS_SENTINEL)
    return exact_quantile(
        valid_df.selectExpr("abs(double(days_employed)) AS days"), "days", 0.5
    )


def add_derived_features(
    applicants: DataFrame, median_tenure_days: float | None
) -> DataFrame:
    """Add the six derived features to applicants already joined to their history aggregates.

    Income per year employed divides by a table-wide median tenure, not by the applicant's own tenure.
    """
    median_tenure_years = F.lit(median_tenure_days).cast("double") / DAYS_PER_YEAR
    return applicants.withColumns(
        {
            "name_family_status_married": F.col("name_family_status").eqNullSafe(
                "Married"
            ),
            "overfinance_amount": ratio("amt_credit", "amt_goods_price"),
            "expected_term": ratio("amt_credit", "amt_annuity"),
            "est_total_repaid": F.col("amt_annuity") * F.col("cnt_payment_mean"),
            "profit_amount": F.col("yield_score_mean") * F.col("amt_credit"),
            "income_per_year_employed": ratio("amt_income_total", median_tenure_years),
        }
    )


def deduplicate_applicants(applications: DataFrame) -> DataFrame:
    """Keep one row per applicant, assuming that rows with the same id are exact duplicates.

    Unlike deduplicating on all columns, this allows column pruning in the scan, and leaves the rows partitioned
    by the join key of the history aggregates. Spark drops duplicates within each task before the shuffle, and
    shuffles whole rows, whereas ``dropDuplicates`` would aggregate every column.
    """
    row_number = F.row_number().over(
        Window.partitionBy(APPLICANT_KEY).orderBy(APPLICANT_KEY)
    )
    return (
        applications.withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .drop("copy_no")
    )


@dataclass(frozen=True)
class EnrichedTable:
    """Applicants with their 48 added feature columns, and the median tenure used to compute them."""

    rows: DataFrame
    typical_days_employed: float | None


def enrich(
    inputs: Inputs,
    applications: DataFrame,
    applicants: DataFrame | None = None,
    among: KeyFilter | None = None,
    summarise: HistoryAggregator = history_summaries,
) -> EnrichedTable:
    """Add all features to ``applicants`` (the deduplicated ``applications``), or to ``applications`` if omitted.

    The median tenure is computed from the raw applications, including duplicates. If the batch is a small subset of the
    applicants with a history, pass its keys as ``among`` to skip computing aggregates that the joins would drop.
    Global statistics of the history tables are still computed from all rows.
    """
    aggregates, median_tenure_days = run_concurrently(
        inputs.spark,
        lambda: summarise(inputs),
        lambda: median_days_employed(applications),
    )
    if among is not None:
        aggregates = map(among.narrow, aggregates)
    joined = join_rollups(
        applications if applicants is None else applicants, APPLICANT_KEY, aggregates
    )
    return EnrichedTable(
        add_derived_features(joined, median_tenure_days), median_tenure_days
    )


def enrich_with_reference_tenure(
    inputs: Inputs,
    applicants: DataFrame,
    median_tenure_days: float | None,
    summarise: HistoryAggregator = history_summaries,
) -> DataFrame:
    """Add all features using a precomputed median tenure, so that no row depends on the rest of its batch."""
    return add_derived_features(
        join_rollups(applicants, APPLICANT_KEY, summarise(inputs)), median_tenure_days
    )


def enrich_train_and_test(
    inputs: Inputs, frozen: bool = False
) -> tuple[EnrichedTable, EnrichedTable]:
    """Enrich and materialize the deduplicated training set and the test set in one pass over the history tables.

    Each set uses its own median tenure. If ``frozen`` is true, the test set reuses the training median.
    """
    train_df = inputs.read("applications", repeatedly=True)
    test_df = inputs.read("new_applications", repeatedly=not frozen)
    combined_df = union_all(
        [
            deduplicate_applicants(train_df).withColumn("is_new", F.lit(False)),
            test_df.withColumn("is_new", F.lit(True)),
        ]
    )
    joined, train_median, test_median = run_concurrently(
        inputs.spark,
        lambda: materialize(
            join_rollups(combined_df, APPLICANT_KEY, history_summaries(inputs))
        ),
        lambda: median_days_employed(train_df),
        lambda: None if frozen else median_days_employed(test_df),
    )
    test_median = train_median if frozen else test_median
    return (
        EnrichedTable(
            add_derived_features(
                joined.filter("NOT is_new").drop("is_new"), train_median
            ),
            train_median,
        ),
        EnrichedTable(
            add_derived_features(
                joined.filter("is_new").drop("is_new", LABEL), test_median
            ),
            test_median,
        ),
    )
