"""Helpers for processing multiple batches in one DataFrame, with separate statistics per batch.

Cross-validation computes the same statistics on many overlapping sets of rows. Stacking them into one DataFrame,
with a zero-based ``batch_no`` column, lets them share every pass over the data. Operators that take ``n_batches``
fit one value per batch and apply it to that batch's rows. A single-batch DataFrame does not need the column.
"""

from collections.abc import Mapping, Sequence
from typing import Any, TypeVar

from pyspark.sql import DataFrame

from tabrisk.functions import sql

BATCH_COLUMN = "batch_no"

Value = TypeVar("Value")


def batch_number_sql(n_batches: int) -> str:
    """Return a SQL expression for a row's batch number."""
    return BATCH_COLUMN if n_batches > 1 else "0"


def batch_columns(n_batches: int) -> list[str]:
    """Return the batch column to retain as a list, which is empty for a single batch."""
    return [BATCH_COLUMN] if n_batches > 1 else []


def batch_value_sql(values: Sequence[Any]) -> str:
    """Return a SQL expression that selects the value for a row's batch, given one value per batch."""
    literals = [sql.literal(value) for value in values]
    return (
        literals[0]
        if len(set(literals)) == 1
        else f"{sql.array(literals)}[{BATCH_COLUMN}]"
    )


def stack_numeric_columns(
    df: DataFrame, columns: Sequence[str], n_batches: int = 1
) -> DataFrame:
    """Unpivot the columns into a double ``value`` column, with one ``series`` ID per column and batch."""
    array_sql = sql.array(map(sql.as_double, columns))
    exploded_df = df.selectExpr(
        f"{batch_number_sql(n_batches)} AS {BATCH_COLUMN}",
        f"posexplode({array_sql}) AS (position, value)",
    )
    return exploded_df.selectExpr(
        f"position * {n_batches} + {BATCH_COLUMN} AS series", "value"
    )


def unstack(
    by_series: Mapping[int, Value], columns: Sequence[str], n_batches: int = 1
) -> dict[str, list[Value | None]]:
    """Regroup per-series results by column and batch, using ``None`` for missing series."""
    return {
        name: [
            by_series.get(position * n_batches + batch) for batch in range(n_batches)
        ]
        for position, name in enumerate(columns)
    }
