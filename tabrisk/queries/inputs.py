"""Queries for loading and validating the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.credit.features import APPLICANT_KEY, CREDIT_KEY
from tabrisk.operators.audit import (
    audit_referential_integrity,
    count_duplicates,
    deduplicate_rows,
)
from tabrisk.operators.frames import repartition_if_small, union_all
from tabrisk.plans.intake import load_applications
from tabrisk.queries.common import open_workspace
from tabrisk.runtime import checkpoint
from tabrisk.sources.csv import infer_types, split_records
from tabrisk.sources.schemas import APPLICATIONS, HISTORY_TABLES
from tabrisk.sources.tables import read_table


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "application_csv_lines"))


def read_application_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid CSV records, quarantine the rest, and return each record's typed columns or validation error."""
    workspace = open_workspace(spark, output)
    lines_df = _read_csv_lines(spark, data_dir)
    return load_applications(
        lines_df, workspace.table("applications"), workspace.table("quarantine")
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CSV column's values by type and infer the column's data type."""
    return infer_types(
        split_records(_read_csv_lines(spark, data_dir), APPLICATIONS.names),
        APPLICATIONS.names,
    )


def dedup_applications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop exact duplicate applications, count the copies removed per row, and write totals to ``reports/dedup``."""
    deduplicated_df = checkpoint(
        deduplicate_rows(read_table(spark, data_dir, "applications"))
    )
    totals_df = deduplicated_df.selectExpr(
        "count(*) AS n_kept", "coalesce(sum(copies_removed), 0) AS n_removed"
    )
    open_workspace(spark, output).report("dedup", "totals").replace(totals_df)
    return deduplicated_df


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates per input table. Duplicates in the history tables silently affect the features."""
    return union_all(
        count_duplicates(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("applications", "new_applications", *HISTORY_TABLES)
    )


def history_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, orphan rows, parents without history and the maximum rows per key for each history table."""
    batches = (
        read_table(spark, data_dir, name).select(APPLICANT_KEY)
        for name in ("applications", "new_applications")
    )
    parent_dfs = {
        APPLICANT_KEY: union_all(batches).distinct(),
        CREDIT_KEY: read_table(spark, data_dir, "bureau"),
    }
    foreign_keys = {
        name: CREDIT_KEY if name == "bureau_balance" else APPLICANT_KEY
        for name in HISTORY_TABLES
    }
    return union_all(
        audit_referential_integrity(
            read_table(spark, data_dir, name), parent_dfs[key], key
        ).select(F.lit(name).alias("table_name"), "*")
        for name, key in foreign_keys.items()
    )
