"""Input and workspace helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.credit.features import APPLICANT_KEY, LABEL, enrich, deduplicate_applicants
from tabrisk.credit.recipe import DEFAULT_SETTINGS
from tabrisk.models.settings import Settings
from tabrisk.plans.prepare import prepare_training_table
from tabrisk.plans.workspace import Workspace
from tabrisk.runtime import checkpoint, create_warehouse_folder
from tabrisk.sources.tables import ParquetInputs, read_table


def open_workspace(spark: SparkSession, output: str | None) -> Workspace:
    """Open the workspace at ``output``, defaulting to a warehouse folder scoped to the Spark application."""
    return Workspace(spark, output or create_warehouse_folder(spark))


def prepare_workspace(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> Workspace:
    """Open a workspace and populate it with the enriched and split training table."""
    workspace = open_workspace(spark, output)
    prepare_training_table(ParquetInputs(spark, data_dir), workspace, settings)
    return workspace


def read_applicants(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the ID, label and given columns from the applications table and drop duplicate rows."""
    return (
        read_table(spark, data_dir, "applications")
        .select(APPLICANT_KEY, LABEL, *columns)
        .distinct()
    )


def materialize_applicants(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Checkpoint the result of ``read_applicants`` for operators that make multiple passes."""
    return checkpoint(read_applicants(spark, data_dir, *columns))


def build_enriched_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the applications and add the 48 feature columns."""
    applications = read_table(spark, data_dir, "applications")
    return enrich(
        ParquetInputs(spark, data_dir),
        applications,
        deduplicate_applicants(applications),
    ).rows
