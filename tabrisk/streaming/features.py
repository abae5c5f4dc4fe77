"""Incremental updates of history features. Late data is always accepted, so no watermarks are used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabrisk.credit import features
from tabrisk.credit.features import (
    APPLICANT_KEY,
    BUREAU_ROLLUP,
    CREDIT_KEY,
    INSTALLMENT_ROLLUP,
)
from tabrisk.operators.frames import select_existing_columns, with_expressions
from tabrisk.operators.lookup import KeyFilter
from tabrisk.plans.refresh import compute_merged_rows
from tabrisk.runtime import materialize
from tabrisk.sources.store import TransactionId, StoredTable
from tabrisk.streaming.arrivals import Progress, start

# Per-applicant counts of credits with at least one monthly status, and of credits ever reported closed.
_CREDIT_COUNT_COLUMNS = ("state__n_reported", "state__n_closed")


def track_installment_features(
    payments: DataFrame, table: StoredTable, progress: Progress
) -> StreamingQuery:
    """Upsert payment features for the applicants affected by each micro-batch.

    The streaming query is stateless. Each applicant's running sums are stored alongside their features, and each
    micro-batch is aggregated separately and merged into the affected rows.
    """

    def upsert_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        table.upsert(
            compute_merged_rows(
                table, INSTALLMENT_ROLLUP, features.payment_measures(batch_df)
            ),
            APPLICANT_KEY,
            txn_id,
        )

    return start(payments, progress, upsert_batch)


def read_installment_features(table: StoredTable) -> DataFrame:
    """Read the five features maintained by ``track_installment_features``."""
    return table.read().select(APPLICANT_KEY, *INSTALLMENT_ROLLUP.feature_names)


def track_bureau_features(
    monthly_states: DataFrame,
    bureau: DataFrame,
    credit_table: StoredTable,
    table: StoredTable,
    progress: Progress,
) -> StreamingQuery:
    """Maintain bureau features in ``table`` from the known credits and all monthly statuses received so far.

    The aggregation has two levels. ``credit_table`` stores each credit's applicant and whether it has been reported
    and closed. Only credit-level changes propagate to the applicant, so their other credits are never reread.
    ``bureau`` is read only to initialize the tables.
    """
    credits_df = bureau.filter(F.col(APPLICANT_KEY).isNotNull())
    if not credit_table.exists():
        credit_table.replace(
            credits_df.selectExpr(CREDIT_KEY, APPLICANT_KEY, "bigint(NULL) AS ever_c"),
            sort_by=CREDIT_KEY,
        )
    if not table.exists():
        unreported_df = with_expressions(
            credits_df,
            dict.fromkeys(["oldest_balance_month", "ever_c"], "bigint(NULL)"),
        )
        features_df = BUREAU_ROLLUP.apply(features.add_credit_flags(unreported_df))
        table.replace(
            with_expressions(features_df, dict.fromkeys(_CREDIT_COUNT_COLUMNS, "0L")),
            sort_by=APPLICANT_KEY,
        )

    def upsert_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        reports_df = materialize(_summarize_credit_reports(batch_df, credit_table))
        applicants_df = KeyFilter.of(reports_df, APPLICANT_KEY).narrow(table.read())
        # Upsert applicants first: a replay that has yet to update them must still see the previous credit state.
        table.upsert(
            _update_applicant_features(applicants_df, reports_df), APPLICANT_KEY, txn_id
        )
        changed_credits_df = reports_df.filter("ever_c > coalesce(closed_before, -1)")
        credit_table.upsert(
            changed_credits_df.select(CREDIT_KEY, APPLICANT_KEY, "ever_c"),
            CREDIT_KEY,
            txn_id,
        )

    return start(monthly_states, progress, upsert_batch)


def read_bureau_features(table: StoredTable) -> DataFrame:
    """Read the fifteen features maintained by ``track_bureau_features``."""
    return table.read().drop(*_CREDIT_COUNT_COLUMNS)


def _summarize_credit_reports(
    batch_df: DataFrame, credit_table: StoredTable
) -> DataFrame:
    """Aggregate the batch per known credit, adding its applicant and ``closed_before`` (null if never reported)."""
    known_credits_df = (
        KeyFilter.of(batch_df, CREDIT_KEY)
        .narrow(credit_table.read())
        .withColumnRenamed("ever_c", "closed_before")
    )
    return features.merge_credit_states(features.monthly_credit_states(batch_df)).join(
        known_credits_df, CREDIT_KEY
    )


def _update_applicant_features(
    stored_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    deltas_df = reports_df.groupBy(APPLICANT_KEY).agg(
        F.expr("min(oldest_balance_month) AS oldest"),
        F.expr("count_if(closed_before IS NULL) AS newly_reported"),
        F.expr("count_if(ever_c > coalesce(closed_before, 0)) AS newly_closed"),
    )
    n_reported, n_closed = _CREDIT_COUNT_COLUMNS
    update_exprs = {
        "oldest_balance_month_min": "least(oldest_balance_month_min, oldest)",
        "ever_c_mean": f"({n_closed} + newly_closed) / ({n_reported} + newly_reported)",
        n_reported: f"{n_reported} + newly_reported",
        n_closed: f"{n_closed} + newly_closed",
    }
    return select_existing_columns(
        with_expressions(stored_df.join(deltas_df, APPLICANT_KEY), update_exprs),
        stored_df.columns,
    )
