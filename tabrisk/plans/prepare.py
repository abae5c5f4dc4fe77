"""Build the training table, with its train/validation split, from the seven raw tables."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.credit.features import (
    ADDED_COLUMNS,
    EnrichedTable,
    enrich,
    history_summaries,
)
from tabrisk.credit.recipe import DEFAULT_SETTINGS
from tabrisk.models.preparation import recode_label
from tabrisk.models.settings import Settings
from tabrisk.operators.frames import column, select_existing_columns
from tabrisk.operators.lookup import ENTRY_BYTES, LookupTable
from tabrisk.operators.sampling import build_split_column
from tabrisk.plans.summaries import StoredSummaries
from tabrisk.plans.workspace import TrainingTable, Workspace
from tabrisk.runtime import checkpoint, run_concurrently
from tabrisk.sources.schemas import APPLICATIONS, HISTORY_TABLES
from tabrisk.sources.tables import Inputs

log = logging.getLogger(__name__)


def get_preparation_fingerprint(inputs: Inputs, settings: Settings) -> dict[str, str]:
    """Return a fingerprint of the input files and settings that the training table depends on."""
    relevant_settings = settings.describe(
        "key", "label", "label_codes", "validation_share", "seed"
    )
    return {
        "inputs": inputs.state(["applications", *HISTORY_TABLES]),
        "settings": relevant_settings,
    }


def _read_applications(inputs: Inputs, settings: Settings) -> DataFrame:
    """Read all input columns so a keep list can reference any of them. A coded label keeps its type until recoded."""
    schema = StructType(
        [
            field
            for field in APPLICATIONS
            if not settings.label_codes or field.name != settings.label
        ]
    )
    df = inputs.read_as("applications", schema, others=True, repeatedly=True)
    if conflicting_columns := [
        name for name in df.columns if name.lower() in (*ADDED_COLUMNS, "split")
    ]:
        log.warning(
            "The delivered column(s) %s give way to the computed ones",
            ", ".join(conflicting_columns),
        )
    # Spark resolves columns case-insensitively, so the rename normalises the label to its configured casing.
    return recode_label(
        df.drop(*conflicting_columns).withColumnRenamed(settings.label, settings.label),
        settings,
    )


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Remove exact duplicate rows. When few keys are duplicated, only the rows with those keys are shuffled."""
    key_counts = df.groupBy(F.xxhash64(column(key)).alias("_hash")).count()
    duplicate_hashes = checkpoint(key_counts.filter("count > 1").select("_hash"))
    if not LookupTable(
        duplicate_hashes, duplicate_hashes.count() * ENTRY_BYTES
    ).is_small:
        return df.distinct()
    join_duplicates = partial(
        df.join,
        F.broadcast(duplicate_hashes),
        F.xxhash64(column(key)) == duplicate_hashes["_hash"],
    )
    return join_duplicates("left_anti").union(join_duplicates("left_semi").distinct())


def prepare_training_table(
    inputs: Inputs,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    keep_summaries: bool = False,
) -> TrainingTable:
    """Deduplicate, enrich, split and write the applications, overwriting any existing training table.

    The split uses only keys and labels, so the wide rows are computed and written once. The number of duplicates
    removed is logged and is also available from ``TrainingTable.copies_removed``. With ``keep_summaries``, the
    history summaries are persisted too, so that scoring does not have to scan the same history tables again.
    """
    fingerprint, applications = run_concurrently(
        inputs.spark,
        lambda: get_preparation_fingerprint(inputs, settings),
        lambda: _read_applications(inputs, settings),
    )

    def compute_split() -> Column:
        labels_df = checkpoint(
            select_existing_columns(
                applications, [settings.key, settings.label]
            ).distinct()
        )
        return build_split_column(
            labels_df,
            settings.key,
            settings.label,
            settings.validation_share,
            settings.seed,
        )

    def deduplicate_and_enrich() -> EnrichedTable:
        summarise = (
            StoredSummaries(workspace).replace if keep_summaries else history_summaries
        )
        return enrich(
            inputs,
            applications,
            deduplicate_rows(applications, settings.key),
            summarise=summarise,
        )

    enriched, split_column, n_input_rows = run_concurrently(
        inputs.spark, deduplicate_and_enrich, compute_split, applications.count
    )
    workspace.training_output.replace(
        enriched.rows.withColumn("split", split_column),
        partition_by=["split"],
        typical_days_employed=enriched.typical_days_employed,
        n_delivered=n_input_rows,
        basis=fingerprint,
    )
    table = workspace.load_training_table()
    log.info(
        "Removed %d repeated applications of %d", table.copies_removed(), n_input_rows
    )
    return table
