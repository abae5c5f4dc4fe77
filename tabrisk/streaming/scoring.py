"""Streaming model scoring for incoming applicants."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabrisk.credit.features import (
    APPLICANT_KEY,
    history_summaries,
    add_derived_features,
)
from tabrisk.operators.lookup import KeyFilter
from tabrisk.operators.rollup import join_rollups, combine_rollups
from tabrisk.plans.workspace import Workspace
from tabrisk.sources.store import TransactionId, StoredTable
from tabrisk.sources.tables import Inputs
from tabrisk.streaming.arrivals import Progress, start

HISTORY_FEATURES_TABLE = "history_features"


def store_history_features(inputs: Inputs, workspace: Workspace) -> None:
    """Store the 42 history features for every applicant with history, to avoid aggregating at scoring time."""
    workspace.table(HISTORY_FEATURES_TABLE).replace(
        combine_rollups(APPLICANT_KEY, history_summaries(inputs)), sort_by=APPLICANT_KEY
    )


def score_arrivals(
    applicants: DataFrame,
    workspace: Workspace,
    model_name: str,
    scores: StoredTable,
    progress: Progress,
) -> StreamingQuery:
    """Append the ``score`` and ``prediction`` of each incoming applicant.

    Only statistics saved at training time are used, so scores do not depend on micro-batch boundaries. Each
    micro-batch reads the current version of the stored history features.
    """
    stored_model = workspace.load_model(model_name)
    history_table = workspace.table(HISTORY_FEATURES_TABLE)

    def score_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        history_df = KeyFilter.of(batch_df, APPLICANT_KEY).narrow(history_table.read())
        enriched_df = add_derived_features(
            join_rollups(batch_df, APPLICANT_KEY, [history_df]),
            stored_model.typical_days_employed,
        )
        scores.append(
            stored_model.model.score(enriched_df, frozen=True).select(
                APPLICANT_KEY, "score", "prediction"
            ),
            txn_id,
        )

    return start(applicants, progress, score_batch)
