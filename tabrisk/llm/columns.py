"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabrisk.operators.frames import column

# Spark's default 10,000-row batch suits numeric data, but would exhaust worker memory with documents and their tokens.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def utf8_bytes(name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def row_key(id_column: str, content_columns: Iterable[str]) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids. Sorts by id (nulls last), then content hash."""
    identifier = column(id_column)
    digest = F.xxhash64(*(column(name).cast("string") for name in content_columns))
    return F.struct(
        identifier.isNull().alias("unnamed"),
        identifier.alias("id"),
        digest.alias("digest"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names, name = {name.lower() for name in df.columns}, f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting existing columns with the same names."""
    name = unique_column_name(df, "record")
    struct_df = df.withColumn(name, struct_column)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def make_batched_udf(
    spark: SparkSession, factory: Callable[[], Callable[[Any], Any]], result_type: str
) -> Callable:
    """Create a Python UDF that processes Arrow batches of a few MB. Only its input column leaves the JVM.

    ``factory`` is called once per task and returns the function to apply to each value. That function receives integer
    arrays as NumPy arrays and returns structs as tuples.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = factory()
        for batch in batches:
            yield pa.array(
                [func(value) for value in _to_python_values(batch)], arrow_type
            )

    return F.arrow_udf(process_batches, data_type)


def _to_python_values(batch: pa.Array) -> Iterable[Any]:
    if pa.types.is_list(batch.type) and pa.types.is_integer(batch.type.value_type):
        return (
            entry.values.drop_null().to_numpy() if entry.is_valid else None
            for entry in batch
        )
    return batch.to_pylist()
