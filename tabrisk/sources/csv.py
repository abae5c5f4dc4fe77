"""Reading and writing CSV files with headers, with declared or inferred schemas and per-line validation."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tabrisk.functions import sql
from tabrisk.functions.scalars import parse_decimal, parse_integer
from tabrisk.operators.frames import (
    column,
    select_existing_columns,
    create_small_dataframe,
    with_expressions,
)
from tabrisk.sources.schemas import get_undeclared_fields

# Strings treated as null. XNA is a valid value, not a null marker.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_INFERRED_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    others: bool = False,
    multiline: bool = False,
    null_values: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Read a CSV file with a header row, or a folder of such files.

    Declared columns are matched by name, ignoring order and case; a missing column or a failed cast raises
    an error. Without a schema, or with ``others``, undeclared columns are also read, with types inferred from
    all their values. Pass ``multiline`` if quoted values contain line breaks; each file is then read by a single
    task, so split the input into many files for parallelism.
    """
    raw_df = spark.read.options(
        **CSV_OPTIONS, multiLine=multiline, enforceSchema=False, mode="FAILFAST"
    ).csv(path)
    if schema is None:
        schema = _infer_schema(raw_df, null_values)
    elif others and (
        undeclared_columns := get_undeclared_fields(raw_df.schema, schema).names
    ):
        schema = StructType(
            [
                *schema,
                *_infer_schema(
                    select_existing_columns(raw_df, undeclared_columns), null_values
                ),
            ]
        )
    source_columns = {name.lower(): sql.quoted(name) for name in raw_df.columns}
    if missing_columns := [
        name for name in schema.names if name.lower() not in source_columns
    ]:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing_columns)}")
    cast_exprs = {
        field.name: _strict_cast_sql(
            source_columns[field.name.lower()], field, null_values
        )
        for field in schema
    }
    return raw_df.selectExpr(
        *(f"{expr} AS {sql.quoted(name)}" for name, expr in cast_exprs.items())
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder, in a format that round-trips through ``read_csv``."""
    df.write.options(**CSV_OPTIONS).csv(path)


def _infer_schema(raw_df: DataFrame, null_values: Sequence[str]) -> StructType:
    records = raw_df.selectExpr(
        f"{sql.array(map(sql.quoted, raw_df.columns))} AS cells"
    )
    type_report = sorted(infer_types(records, raw_df.columns, null_values).collect())
    return StructType(
        [
            StructField(row.column_name, _INFERRED_TYPES[row.inferred_type])
            for row in type_report
        ]
    )


def _null_if_missing_sql(cell: str, null_values: Sequence[str] = NULL_VALUES) -> str:
    return f"IF({_is_missing_sql(cell, null_values)}, NULL, {cell})"


def _is_missing_sql(cell: str, null_values: Sequence[str]) -> str:
    return f"{cell} IN ({', '.join(map(sql.literal, null_values))})"


def _strict_cast_sql(cell: str, field: StructField, null_values: Sequence[str]) -> str:
    """Build SQL that casts a cell to the field's type and raises on invalid values.

    The null markers are listed only once, because every filter on the column duplicates the expression.
    """
    if isinstance(field.dataType, StringType):
        return _null_if_missing_sql(cell, null_values)
    type_name = field.dataType.simpleString()
    error_prefix = sql.literal(
        f"Column {field.name} must hold {type_name} values, not: "
    )
    input_expr = cell
    if isinstance(field.dataType, LongType):
        # Tools without nullable integers write 3 as 3.0 in a column that contains nulls.
        input_expr = (
            f"IF(endswith({cell}, '.0'), left({cell}, length({cell}) - 2), {cell})"
        )
    cast_expr = f"coalesce(TRY_CAST({input_expr} AS {type_name}), raise_error({error_prefix} || {cell}))"
    return (
        f"IF({cell} IS NULL OR {_is_missing_sql(cell, null_values)}, NULL, {cast_expr})"
    )


def split_records(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split each ``raw_line`` into a ``cells`` array column, skipping headers and empty lines.

    The array is null if the line has malformed quoting or the wrong number of cells.
    """
    line = F.col("raw_line")
    is_header = line.rlike(rf'\A("?){re.escape(column_names[0])}\1(?:,|\z)')
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")
    )
    cells = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"),
        F.transform(quoted_cells, _unquote),
    )
    # The explode blocks predicate pushdown, which would duplicate the expensive split for every cell a filter uses.
    records = lines.filter((line != "") & ~is_header).withColumn(
        "cells", F.explode(F.array(cells))
    )
    return records.withColumn(
        "cells", F.when(F.size("cells") == len(column_names), F.col("cells"))
    )


def _unquote(cell: Column) -> Column:
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def parse_records(
    lines: DataFrame, schema: StructType, key: str, label: str
) -> DataFrame:
    """Validate each ``raw_line`` against the schema, adding a ``problem`` column and the typed columns.

    ``problem`` is the first failed check: 'shape' (wrong cell count or malformed quoting), 'number' (failed cast),
    'key' (null key) or 'label' (not 0 or 1). It is null for valid lines. Invalid lines have null in all typed columns.
    """
    cell_exprs = {
        f"_cell{position}": _null_if_missing_sql(f"cells[{position}]")
        for position in range(len(schema))
    }
    typed_columns = {
        field.name: _try_cast_cell(F.col(cell), field.dataType)
        for cell, field in zip(cell_exprs, schema)
    }
    cast_failures = (
        f"{cell} IS NOT NULL AND {sql.quoted(name)} IS NULL"
        for cell, name in zip(cell_exprs, typed_columns)
    )
    error_type = (
        F.when(F.col("cells").isNull(), "shape")
        .when(F.expr(" OR ".join(cast_failures)), "number")
        .when(column(key).isNull(), "key")
        .when(column(label).isNull() | ~column(label).isin(0, 1), "label")
    )
    parsed_df = with_expressions(
        split_records(lines, schema.names), cell_exprs
    ).withColumns(typed_columns)
    output_exprs = (
        f"IF(problem IS NULL, {name}, NULL) AS {name}"
        for name in map(sql.quoted, typed_columns)
    )
    return parsed_df.withColumn("problem", error_type).selectExpr(
        *map(sql.quoted, lines.columns), "problem", *output_exprs
    )


def _try_cast_cell(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, LongType):
        return parse_integer(cell)
    if isinstance(data_type, DoubleType):
        # Adding zero normalizes -0.0 to 0.0, so that equal numbers have the same stored representation.
        return parse_decimal(cell) + 0.0
    return cell.try_cast(data_type)


def infer_types(
    records: DataFrame,
    column_names: Sequence[str],
    null_values: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Count missing, integer, decimal and text values at each position of ``cells`` and infer each column's type.

    A column is 'string' if it has any text, otherwise 'double' if it has decimal or missing values, otherwise 'bigint'.
    """
    cell = F.col("cell")
    type_code = (
        F.when(cell.isNull() | cell.isin(*null_values), 0)
        .when(parse_integer(cell).isNotNull(), 1)
        .when(parse_decimal(cell).isNotNull(), 2)
        .otherwise(3)
    )
    count_columns = ["n_missing", "n_integer", "n_decimal", "n_text"]
    counts_df = (
        records.select(F.posexplode("cells").alias("position", "cell"))
        .select((F.col("position") + 1).alias("column_no"), type_code.alias("kind"))
        .groupBy("column_no")
        .agg(
            *(
                F.count_if(F.col("kind") == code).alias(name)
                for code, name in enumerate(count_columns)
            )
        )
    )
    columns_df = create_small_dataframe(
        records.sparkSession,
        enumerate(column_names, 1),
        "column_no int, column_name string",
    )
    type_expr = "CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal + n_missing > 0 THEN 'double' ELSE 'bigint' END"
    return (
        columns_df.join(counts_df, "column_no", "left")
        .fillna(0, count_columns)
        .withColumn("inferred_type", F.expr(type_expr))
    )
