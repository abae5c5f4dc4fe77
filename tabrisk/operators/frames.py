"""Utilities for reshaping and validating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StructType,
)

from tabrisk.functions import sql
from tabrisk.functions.names import deduplicate_names, safe_name
from tabrisk.functions.scalars import array_literal


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return F.col(sql.quoted(name))


def require_columns(df: DataFrame, names: Iterable[str], required_by: str) -> None:
    """Raise a ``ValueError`` listing the missing columns, if there are any."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in names if name not in existing_cols]:
        raise ValueError(
            f"{required_by} needs the absent column(s) {', '.join(missing_cols)}"
        )


def select_existing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping missing columns."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(sql.quoted(name) for name in dict.fromkeys(names) if name in existing_cols)
    )


def get_numeric_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns in ``names`` that have a numeric or boolean type."""
    return [
        name
        for name in names
        if isinstance(df.schema[name].dataType, (NumericType, BooleanType))
    ]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expression strings."""
    if not expressions:
        return df
    select_exprs = {name: sql.quoted(name) for name in df.columns}
    select_exprs.update(
        {name: f"{expr} AS {sql.quoted(name)}" for name, expr in expressions.items()}
    )
    return df.selectExpr(*select_exprs.values())


def nan_to_null(df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with null, in all columns by default. NaN would sort last and propagate through sums."""
    fields = df.schema if names is None else (df.schema[name] for name in names)
    float_cols = (
        field.name
        for field in fields
        if isinstance(field.dataType, (DoubleType, FloatType))
    )
    return with_expressions(
        df, {name: f"nanvl({sql.quoted(name)}, NULL)" for name in float_cols}
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Sanitize all column names and number any resulting duplicates."""
    return df.toDF(*deduplicate_names(map(safe_name, df.columns)))


def unpivot_features(
    df: DataFrame,
    id_cols: Sequence[str],
    feature_cols: Sequence[str],
    display_names: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and feature: ``id_cols``, ``feature_no``, ``feature`` and ``feature_value``.

    If given, ``display_names`` replace the column names in ``feature``. Rows with null values are retained.
    """
    values_sql = sql.array(map(sql.as_double, feature_cols))
    exploded_df = df.selectExpr(
        *map(sql.quoted, id_cols),
        f"posexplode({values_sql}) AS (feature_no, feature_value)",
    )
    feature_name = string_at_index(
        feature_cols if display_names is None else display_names, "feature_no"
    )
    return exploded_df.select(
        *map(column, id_cols),
        "feature_no",
        feature_name.alias("feature"),
        "feature_value",
    )


def string_at_index(strings: Sequence[str | None], index_col: str) -> Column:
    """Look up a string in a short list by the zero-based index in ``index_col``."""
    return array_literal(strings, "array<string>")[F.col(index_col)]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions so that expensive row-level work runs on all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the planner knows its size and scans need no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, record)) for record in records],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
