"""Ingest raw application CSV lines into a typed table and quarantine invalid records."""

from pyspark.sql import DataFrame

from tabrisk.credit.features import APPLICANT_KEY, LABEL
from tabrisk.operators.frames import select_existing_columns, with_expressions
from tabrisk.runtime import run_concurrently, materialize
from tabrisk.sources.csv import parse_records
from tabrisk.sources.schemas import APPLICATIONS
from tabrisk.sources.store import StoredTable


def validate_applications(lines_df: DataFrame) -> DataFrame:
    """Parse and materialize the lines. Valid records get 29 typed columns; invalid ones get ``problem`` and raw text."""
    parsed_df = parse_records(lines_df, APPLICATIONS, APPLICANT_KEY, LABEL)
    return materialize(
        with_expressions(parsed_df, {"raw_line": "IF(problem IS NULL, NULL, raw_line)"})
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed columns of the records that passed validation."""
    return select_existing_columns(
        parsed_df.filter("problem IS NULL"), APPLICATIONS.names
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid records with their source, raw text and rejection reason."""
    return parsed_df.filter("problem IS NOT NULL").drop(*APPLICATIONS.names)


def load_applications(
    lines_df: DataFrame, applications: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Overwrite the applications and quarantine tables. Return each record's validation result without its raw text."""
    parsed_df = validate_applications(lines_df)
    run_concurrently(
        lines_df.sparkSession,
        lambda: applications.replace(get_valid_records(parsed_df)),
        lambda: quarantine.replace(get_rejected_records(parsed_df)),
    )
    return parsed_df.drop("raw_line")
