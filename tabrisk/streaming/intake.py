"""Streaming ingestion of application CSV lines into a typed, deduplicated table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabrisk.credit.features import APPLICANT_KEY
from tabrisk.operators.frames import repartition_if_small
from tabrisk.operators.lookup import KeyFilter
from tabrisk.plans.intake import (
    get_valid_records,
    validate_applications,
    get_rejected_records,
)
from tabrisk.runtime import run_concurrently
from tabrisk.sources.store import TransactionId, StoredTable
from tabrisk.streaming.arrivals import Progress, start


def take_in_applications(
    lines: DataFrame,
    applications: StoredTable,
    quarantine: StoredTable,
    progress: Progress,
) -> StreamingQuery:
    """Append new valid records, and quarantine invalid lines with their rejection reason.

    Records are deduplicated after parsing, regardless of CSV quoting or arrival time. Each micro-batch is compared
    with the stored table, so there is no streaming state that could grow. Duplicates within a micro-batch are
    reduced map-side before any shuffle.
    """

    def deduplicate(records_df: DataFrame) -> DataFrame:
        if not applications.exists():
            return records_df.distinct()
        return records_df.distinct().subtract(
            KeyFilter.of(records_df, APPLICANT_KEY).narrow(applications.read())
        )

    def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        validated_df = validate_applications(repartition_if_small(batch_df))
        run_concurrently(
            applications.spark,
            lambda: applications.append(
                deduplicate(get_valid_records(validated_df)),
                txn_id,
                sort_by=APPLICANT_KEY,
            ),
            lambda: quarantine.append(get_rejected_records(validated_df), txn_id),
        )

    return start(lines, progress, write_batch)
