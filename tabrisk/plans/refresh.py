"""Incrementally refresh stored features from a new batch, without rereading the existing history.

The tables store partial aggregates in ``state__`` columns alongside their features. Each batch is aggregated
separately and merged into the affected rows. Its ID is committed atomically with the data, so merges are
idempotent: a repeated or interrupted merge never counts a batch twice.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.credit import features
from tabrisk.credit.features import APPLICANT_KEY
from tabrisk.operators.frames import select_existing_columns, union_all
from tabrisk.operators.lookup import KeyFilter
from tabrisk.operators.rollup import Rollup, join_rollups
from tabrisk.runtime import run_concurrently, map_concurrently, materialize
from tabrisk.sources.store import TransactionId, StoredTable
from tabrisk.sources.tables import Inputs

# History tables that receive new rows monthly, mapped to their row-level measure function and rollup.
MONTHLY_HISTORIES: dict[str, tuple[Callable[[DataFrame], DataFrame], Rollup]] = {
    "credit_card_balance": (features.card_statement_measures, features.CARD_ROLLUP),
    "installments_payments": (features.payment_measures, features.INSTALLMENT_ROLLUP),
    "pos_cash_balance": (lambda df: df, features.POS_CASH_ROLLUP),
}


def compute_merged_rows(
    table: StoredTable, rollup: Rollup, batch_df: DataFrame
) -> DataFrame:
    """Return the merged aggregates for the keys in ``batch_df``. Only files that may contain those keys are read."""
    batch_aggregates = rollup.mergeable(batch_df)
    if not table.exists():
        return batch_aggregates
    return rollup.merge(
        KeyFilter.of(batch_df, rollup.key).narrow(table.read()),
        batch_aggregates,
        "right",
    )


def upsert_rollup(
    table: StoredTable, rollup: Rollup, batch_df: DataFrame, batch_id: str
) -> None:
    """Upsert the rollup of ``batch_df`` into the table, creating the table on the first batch."""
    transaction_id = TransactionId(batch_id)
    if table.has_applied(transaction_id):
        return
    merged_df = compute_merged_rows(table, rollup, batch_df)
    first_batch_id = F.lit(batch_id)
    if table.exists():
        first_batch_id = F.coalesce("first_delivery", first_batch_id)
    updates_df = merged_df.withColumns(
        {"first_delivery": first_batch_id, "last_delivery": F.lit(batch_id)}
    )
    table.upsert(updates_df, rollup.key, transaction_id)


def read_rollup(table: StoredTable, rollup: Rollup) -> DataFrame:
    """Read the features, with ``change_kind`` marking rows as inserted, updated or unchanged by the latest batch."""
    latest_batch_id = table.current().notes["last_source"]
    change_kind = (
        F.when(F.col("first_delivery") == latest_batch_id, "inserted")
        .when(F.col("last_delivery") == latest_batch_id, "updated")
        .otherwise("unchanged")
    )
    return table.read().select(
        rollup.key, *rollup.feature_names, change_kind.alias("change_kind")
    )


def write_enriched(inputs: Inputs, table: StoredTable) -> None:
    """Write the enriched applicants with the partial aggregates that ``refresh_enriched`` needs to update them."""
    applications = inputs.read("applications", repeatedly=True)
    previous_features_df, median_days_employed = run_concurrently(
        inputs.spark,
        lambda: features.previous_application_features(
            inputs.read("previous_applications", repeatedly=True)
        ),
        lambda: features.median_days_employed(applications),
    )
    summaries = [
        features.bureau_features(inputs.read("bureau"), inputs.read("bureau_balance")),
        previous_features_df,
        *(
            _to_partial_aggregates(name, inputs.read(name))
            for name in MONTHLY_HISTORIES
        ),
    ]
    joined_df = join_rollups(
        features.deduplicate_applicants(applications), APPLICANT_KEY, summaries
    )
    enriched_df = features.add_derived_features(joined_df, median_days_employed)
    table.replace(
        enriched_df.withColumn("last_delivery", F.lit(None).cast("string")),
        sort_by=APPLICANT_KEY,
    )


def refresh_enriched(
    table: StoredTable, new_rows: Mapping[str, DataFrame], batch_id: str
) -> None:
    """Merge new rows from any monthly history table into the affected applicants. Unknown IDs are ignored."""
    if not new_rows or new_rows.keys() - MONTHLY_HISTORIES.keys():
        raise ValueError(
            f"A refresh takes new rows of {', '.join(MONTHLY_HISTORIES)}, not of {list(new_rows)}"
        )
    transaction_id = TransactionId(batch_id)
    if table.has_applied(transaction_id):
        return
    summaries = map_concurrently(
        table.spark,
        new_rows,
        lambda name: materialize(_to_partial_aggregates(name, new_rows[name])),
    )
    affected_keys = union_all(
        summary.select(APPLICANT_KEY) for summary in summaries.values()
    )
    updates_df = (
        KeyFilter.of(affected_keys, APPLICANT_KEY)
        .narrow(table.read())
        .join(affected_keys, APPLICANT_KEY, "left_semi")
    )
    for name, summary in summaries.items():
        _, rollup = MONTHLY_HISTORIES[name]
        updates_df = rollup.merge(updates_df, summary, "left")
    table.upsert(
        updates_df.withColumn("last_delivery", F.lit(batch_id)),
        APPLICANT_KEY,
        transaction_id,
    )


def read_enriched(table: StoredTable) -> DataFrame:
    """Read the 77 enriched columns, plus a ``refreshed`` flag for applicants affected by the latest batch."""
    latest_batch_id = table.current().notes.get("last_source")
    df = table.read().withColumn(
        "refreshed", F.coalesce(F.col("last_delivery") == latest_batch_id, F.lit(False))
    )
    return select_existing_columns(
        df,
        [
            name
            for name in df.columns
            if not name.startswith(("state__", "last_delivery"))
        ],
    )


def _to_partial_aggregates(table_name: str, df: DataFrame) -> DataFrame:
    with_measures, rollup = MONTHLY_HISTORIES[table_name]
    return rollup.mergeable(with_measures(df))
