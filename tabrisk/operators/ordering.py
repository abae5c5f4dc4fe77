"""Running totals and row numbers over a global sort order, without a single-partition window.

Rows are range-partitioned by the sort key. Windows run within each range, and one summary row per range
carries totals across partition boundaries. The sort key must be unique, so aggregate ties first.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.scalars import array_literal
from tabrisk.runtime import checkpoint

RANGE_ID_COLUMN = "_range"

SortOrder = Sequence[Column | str]


def with_range_id(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Partition rows into evenly sized ranges and add the range id. Boundaries may differ between actions."""
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_ID_COLUMN, F.spark_partition_id()
    )


def materialize_ranges(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Apply ``with_range_id`` and checkpoint the result, so that later actions see the same boundaries."""
    return checkpoint(with_range_id(df, order_by))


def with_running_totals(
    partitioned_df: DataFrame, order_by: SortOrder, sum_cols: Mapping[str, Column | str]
) -> tuple[DataFrame, dict[str, int]]:
    """Add inclusive running totals of integer columns over materialized ranges; also return the grand totals."""
    summaries = (
        partitioned_df.groupBy(RANGE_ID_COLUMN)
        .agg(*(F.sum(col).alias(name) for name, col in sum_cols.items()))
        .collect()
    )
    running_window = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    columns, grand_totals = {}, {}
    for name, col in sum_cols.items():
        totals = {summary[RANGE_ID_COLUMN]: summary[name] or 0 for summary in summaries}
        offsets = list(
            accumulate(
                (
                    totals.get(range_id, 0)
                    for range_id in range(max(totals, default=0) + 1)
                ),
                initial=0,
            )
        )
        columns[name] = _lookup_by_range_id(offsets, "bigint") + F.sum(col).over(
            running_window
        )
        grand_totals[name] = offsets[-1]
    return partitioned_df.withColumns(columns), grand_totals


def with_lead_values(
    partitioned_df: DataFrame, order_by: SortOrder, lead_cols: Mapping[str, str]
) -> DataFrame:
    """Add the next row's value for each ``{new name: source column}``; null in the last row."""
    window = Window.partitionBy(RANGE_ID_COLUMN).orderBy(*order_by)
    first_rows_df = partitioned_df.withColumn(
        "_place", F.row_number().over(window)
    ).filter("_place = 1")
    first_rows = sorted(
        first_rows_df.select(RANGE_ID_COLUMN, *lead_cols.values()).collect()
    )
    columns = {}
    for new_name, name in lead_cols.items():
        next_values = {
            row[RANGE_ID_COLUMN]: next_row[name]
            for row, next_row in zip(first_rows, first_rows[1:])
        }
        values_by_range = [
            next_values.get(range_id)
            for range_id in range(max(next_values, default=0) + 1)
        ]
        next_range_value = _lookup_by_range_id(
            values_by_range, partitioned_df.schema[name].dataType.simpleString()
        )
        is_last_in_range = F.lead(F.lit(1)).over(window).isNull()
        columns[new_name] = F.when(is_last_in_range, next_range_value).otherwise(
            F.lead(name).over(window)
        )
    return partitioned_df.withColumns(columns)


def _lookup_by_range_id(values: Sequence[float | None], value_type: str) -> Column:
    return F.get(array_literal(values, f"array<{value_type}>"), RANGE_ID_COLUMN)


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based row number in the given order to a DataFrame of any size; also return the row count."""
    numbered_df, totals = with_running_totals(
        materialize_ranges(df, order_by), order_by, {output_col: F.lit(1)}
    )
    return (
        numbered_df.withColumn(output_col, F.col(output_col) - 1).drop(RANGE_ID_COLUMN),
        totals[output_col],
    )


def rank_top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with their 1-based rank in ``place``. Only those rows move to a single partition."""
    window = Window.partitionBy(F.spark_partition_id()).orderBy(*order_by)
    return (
        take_top_n(df, order_by, n)
        .coalesce(1)
        .withColumn("place", F.row_number().over(window))
    )


def take_top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows in sort order. Each task keeps only ``n`` rows, which avoids a full sort."""
    return df.orderBy(*order_by).limit(n)
