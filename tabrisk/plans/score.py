"""Score an unlabelled batch with a saved model and explain its predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.credit.features import (
    APPLICANT_KEY,
    LABEL,
    HistoryAggregator,
    enrich,
    enrich_with_reference_tenure,
    history_summaries,
)
from tabrisk.operators.lookup import KeyFilter
from tabrisk.plans.summaries import StoredSummaries
from tabrisk.plans.workspace import StoredModel, Workspace
from tabrisk.runtime import materialize
from tabrisk.sources.csv import CSV_OPTIONS, write_csv
from tabrisk.sources.schemas import HISTORY_TABLES, SCHEMAS
from tabrisk.sources.tables import Inputs


def enrich_new_batch(
    inputs: Inputs,
    schema: StructType = SCHEMAS["new_applications"],
    summarise: HistoryAggregator = history_summaries,
) -> DataFrame:
    """Enrich ``new_applications`` using the batch's own median tenure, and materialize it for multi-pass cleaning."""
    batch_df = inputs.read_as("new_applications", schema, repeatedly=True)
    return materialize(
        enrich(
            inputs,
            batch_df,
            among=KeyFilter.of(batch_df, APPLICANT_KEY),
            summarise=summarise,
        ).rows
    )


def get_scoring_fingerprint(
    inputs: Inputs, frozen: bool = False
) -> dict[str, str | bool]:
    """Return a fingerprint of everything a submission file depends on, other than the model."""
    return {
        "inputs": inputs.state(["new_applications", *HISTORY_TABLES]),
        "frozen": frozen,
    }


def build_new_batch_matrix(
    inputs: Inputs,
    stored_model: StoredModel,
    frozen: bool = False,
    summarise: HistoryAggregator = history_summaries,
) -> DataFrame:
    """Build the ``new_applications`` feature matrix using batch statistics, or training statistics if ``frozen``."""
    if frozen:
        batch_df = inputs.read_as("new_applications", stored_model.application_schema)
        enriched_df = enrich_with_reference_tenure(
            inputs, batch_df, stored_model.typical_days_employed, summarise
        )
    else:
        enriched_df = enrich_new_batch(
            inputs, stored_model.application_schema, summarise
        )
    return stored_model.model.preparation.matrix(enriched_df, frozen=frozen)


def score_batch(
    inputs: Inputs, workspace: Workspace, model_name: str, frozen: bool = False
) -> DataFrame:
    """Write each new applicant's probability of default to ``<model name>_submission`` as CSV with a header.

    The probability column is named after the label. Returns the scores read back from the file.
    """
    stored_model = workspace.load_model(model_name)
    fingerprint = get_scoring_fingerprint(inputs, frozen)
    scores_df = stored_model.model.score_matrix(
        build_new_batch_matrix(
            inputs, stored_model, frozen, StoredSummaries(workspace).current
        )
    )
    with workspace.submission_output(model_name).publish(
        made_from=stored_model.version, basis=fingerprint
    ) as version:
        write_csv(
            scores_df.select(APPLICANT_KEY, F.col("score").alias(LABEL)), version.path
        )
    return read_submission(workspace, model_name)


def read_submission(workspace: Workspace, model_name: str) -> DataFrame:
    """Read a model's current submission file."""
    path = workspace.submission_output(model_name).current().path
    return (
        workspace.spark.read.options(**CSV_OPTIONS)
        .schema(f"{APPLICANT_KEY} bigint, {LABEL} double")
        .csv(path)
    )


def explain_batch(
    inputs: Inputs, workspace: Workspace, model_name: str, frozen: bool = False
) -> DataFrame:
    """Compute per-feature contributions to each new applicant's score using a saved tree model."""
    stored_model = workspace.load_model(model_name)
    return stored_model.model.explain(
        build_new_batch_matrix(
            inputs, stored_model, frozen, StoredSummaries(workspace).current
        )
    )
