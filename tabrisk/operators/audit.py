"""Data quality checks for duplicate rows and referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.sql import quoted
from tabrisk.operators.frames import column, nan_to_null


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns, treating NaN as null, and add a ``copies_removed`` count to each row."""
    return (
        nan_to_null(df)
        .groupBy(*map(quoted, df.columns))
        .agg((F.count("*") - 1).alias("copies_removed"))
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``n_distinct``, ``n_repeats`` and the size of the largest duplicate group."""
    return deduplicate_rows(df).selectExpr(
        "coalesce(sum(copies_removed + 1), 0) AS n_rows",
        "count(*) AS n_distinct",
        "coalesce(sum(copies_removed), 0) AS n_repeats",
        "coalesce(max(copies_removed + 1), 0) AS max_copies",
    )


def audit_referential_integrity(
    child_df: DataFrame, parent_keys_df: DataFrame, key: str
) -> DataFrame:
    """Return one row counting matched, orphaned and null-key child rows, childless parents and max rows per key.

    ``parent_keys_df`` must be unique on ``key``. Child rows are counted per key first, so the join is one-to-one.
    """
    child_counts_df = child_df.groupBy(column(key)).agg(F.count("*").alias("n"))
    parent_df = parent_keys_df.select(column(key), F.lit(True).alias("is_parent"))
    has_key = f"{quoted(key)} IS NOT NULL"
    return child_counts_df.join(parent_df, key, "full").selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        f"coalesce(sum(n) FILTER (WHERE NOT {has_key}), 0) AS null_key_rows",
        f"coalesce(sum(n) FILTER (WHERE {has_key} AND is_parent IS NULL), 0) AS orphan_rows",
        "coalesce(sum(n) FILTER (WHERE is_parent), 0) AS linked_rows",
        "count_if(n IS NULL) AS parents_without_rows",
        f"coalesce(max(n) FILTER (WHERE {has_key}), 0) AS max_rows_per_key",
    )
