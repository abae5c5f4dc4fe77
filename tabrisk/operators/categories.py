"""Compute per-category values for multiple columns in one aggregation, and look them up for each row."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabrisk.functions import sql
from tabrisk.operators.batches import BATCH_COLUMN, batch_number_sql
from tabrisk.operators.frames import column, with_expressions
from tabrisk.operators.lookup import (
    ENTRY_BYTES,
    InlineTable,
    LookupTable,
    with_lookup_columns,
)
from tabrisk.runtime import checkpoint


def category_as_string(df: DataFrame, name: str) -> Column:
    """Cast a column to string so that columns of any type can share one table. 2.0 and 2 map to the same category."""
    value = column(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        int_value = value.try_cast("bigint")
        return F.when(value == int_value, int_value.cast("string")).when(
            ~F.isnan(value), value.cast("string")
        )
    return value.cast("string")


def group_by_category(
    df: DataFrame, columns: Sequence[str], n_batches: int = 1, **value_cols: Column
) -> GroupedData:
    """Unpivot ``columns`` and group ``value_cols`` by ``column_no``, category (as ``entry``) and batch."""
    projected_df = df.select(
        F.expr(batch_number_sql(n_batches)).alias(BATCH_COLUMN),
        F.array(*(category_as_string(df, name) for name in columns)).alias("entries"),
        *(value.alias(name) for name, value in value_cols.items()),
    )
    exploded_df = projected_df.select(
        BATCH_COLUMN,
        *value_cols,
        F.posexplode_outer("entries").alias("column_no", "entry"),
    )
    return exploded_df.groupBy("column_no", "entry", BATCH_COLUMN)


@dataclass(frozen=True)
class CategoryValues:
    """One lookup table per column, mapping each category to its list of per-batch values."""

    tables: Mapping[str, InlineTable | LookupTable]
    key: str
    n_batches: int

    @classmethod
    def of(
        cls,
        aggregated_df: DataFrame,
        columns: Sequence[str],
        key: str,
        n_batches: int = 1,
    ) -> "CategoryValues":
        """Build lookup tables from the ``value`` of each ``group_by_category`` group.

        Only tables whose measured size is small enough to inline are collected to the driver.
        """
        lookup_df = checkpoint(_collect_batch_values(aggregated_df, n_batches))
        size_expr = F.expr(
            f"sum(coalesce(octet_length(entry), 0) + {n_batches * ENTRY_BYTES})"
        )
        table_bytes = dict(lookup_df.groupBy("column_no").agg(size_expr).collect())
        tables: list[InlineTable | LookupTable] = [
            LookupTable(
                lookup_df.filter(f"column_no = {index}").drop("column_no"),
                table_bytes.get(index, 0),
            )
            for index in range(len(columns))
        ]
        inline_indices = [index for index, table in enumerate(tables) if table.is_tiny]
        inline_rows = lookup_df.filter(
            F.col("column_no").isin(inline_indices)
        ).collect()
        value_type = lookup_df.schema["value"].dataType.simpleString()
        for index in inline_indices:
            rows = [row for row in inline_rows if row.column_no == index]
            tables[index] = InlineTable(
                [row.entry for row in rows], [row.value for row in rows], value_type
            )
        return cls(dict(zip(columns, tables)), key, n_batches)

    def attach(
        self, df: DataFrame, output_cols: Sequence[str], formula: str = "{value}"
    ) -> DataFrame:
        """Add one output column per input column by applying the SQL ``formula`` to its category's value.

        The looked-up value is null for unseen categories.
        """
        lookups = {
            output: (category_as_string(df, name), self.tables[name])
            for output, name in zip(output_cols, self.tables)
        }
        value_exprs = {
            output: f"{sql.quoted(output)}[{batch_number_sql(self.n_batches)}]"
            for output in output_cols
        }
        enriched_df = with_lookup_columns(df, self.key, lookups)
        return with_expressions(
            enriched_df,
            {
                output: formula.format(value=value)
                for output, value in value_exprs.items()
            },
        )


def _collect_batch_values(aggregated_df: DataFrame, n_batches: int) -> DataFrame:
    if n_batches == 1:
        return aggregated_df.selectExpr("column_no", "entry", "array(value) AS value")
    values_sql = sql.array(
        f"any_value(value) FILTER (WHERE {BATCH_COLUMN} = {batch})"
        for batch in range(n_batches)
    )
    return aggregated_df.groupBy("column_no", "entry").agg(
        F.expr(f"{values_sql} AS value")
    )
