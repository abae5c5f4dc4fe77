"""Hilbert curve sharding for multi-column data skipping, using only DataFrame functions.

Each column is bucketized into ordered quantile bins. A Hilbert curve traverses the resulting grid while preserving
locality. Rows are sorted by curve index and split into contiguous shards, so each shard spans a narrow range of every
column and file statistics can prune most shards for a filter on any of them.

Rows are shuffled once, range-partitioned by (curve index, id). This also splits skewed values or cells, even one that
holds a third of the rows, and no task has to hold a whole shard.
"""

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.scalars import array_literal
from tabrisk.llm.columns import bind, row_key, unique_column_name
from tabrisk.operators.frames import column
from tabrisk.operators.ordering import materialize_ranges, with_running_totals
from tabrisk.runtime import run_concurrently, materialize

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point with coordinates below ``2**bits`` (Skilling, 2004)."""
    if not 0 < len(coordinates) * bits < 64:
        raise ValueError("A curve index needs 1 to 63 bits in all")
    levels = reversed(range(bits))
    axes = range(len(coordinates))
    steps = [
        {"level": level, "axis": axis, "low": 2**level - 1}
        for level in levels
        for axis in axes
    ]
    steps_array = array_literal(steps, "array<struct<level int, axis int, low long>>")

    def rotate_point(point: Column, step: Column) -> Column:
        """Invert the first axis's bits below the step's level, or swap them with those of the step's axis."""
        first, current = point[0], point[step["axis"]]
        invert = F.getbit(current, step["level"]) == 1
        diff_bits = first.bitwiseXOR(current).bitwiseAND(step["low"])

        def update_coordinate(value: Column, axis: Column) -> Column:
            swap = ~invert & ((axis == 0) | (axis == step["axis"]))
            return value.bitwiseXOR(
                F.when(invert & (axis == 0), step["low"])
                .when(swap, diff_bits)
                .otherwise(0)
            )

        return F.transform(point, update_coordinate)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return index * 2 + index.bitwiseAND(1).bitwiseXOR(
                F.getbit(point[step["axis"]], step["level"])
            )

        return F.aggregate(steps_array, F.lit(0).cast("long"), append_bit)

    return F.aggregate(
        steps_array,
        F.array(*coordinates).cast("array<long>"),
        rotate_point,
        decode_gray_code,
    )


def cell_edges(rows: DataFrame, name: str, bits: int) -> list[Any]:
    """Return a column's quantile bin edges: for each bin from 1 on, the smallest value in that bin or a later one.

    Values are binned by their midrank among all non-null rows, so the edges are exact and deterministic.
    """
    counts_df = (
        rows.select(column(name).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    ranked_df, totals = with_running_totals(
        materialize_ranges(counts_df, ["value"]), ["value"], {"upto": "count"}
    )
    bin_expr = F.floor(
        (F.col("upto") - F.col("count") / 2) / max(totals["upto"], 1) * 2**bits
    )
    edges: list[Any] = []
    for bin_index, min_value in sorted(
        ranked_df.groupBy(bin_expr).agg(F.min("value")).collect()
    ):
        edges += [min_value] * (bin_index - len(edges))
    return edges


def _bucketize(value: Column, edges: Sequence[Any], bits: int) -> Column:
    """Return the number of edges at or below the value using binary search, or 0 for null."""
    if not edges:
        return F.lit(0)
    literals = {edge: F.lit(edge) for edge in set(edges)}
    strides = array_literal([2**level for level in reversed(range(bits))], "array<int>")

    def binary_search(edges_array: Column) -> Column:
        def advance(n_below: Column, stride: Column) -> Column:
            return F.when(
                F.get(edges_array, n_below + stride - 1) <= value, n_below + stride
            ).otherwise(n_below)

        return F.aggregate(strides, F.lit(0), advance)

    return bind(F.array(*(literals[edge] for edge in edges)), binary_search)


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 8,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a consecutive ``slot`` within that shard to every row.

    Shard sizes differ by at most one row; with fewer rows than shards, the trailing shards are empty. ``dimensions``
    may be numeric, string or datetime columns, and each is split into ``2**bits`` bins. Nulls go to the first bin and
    NaNs to the last. Rows in the same grid cell are ordered by id, nulls last, and duplicate rows get adjacent slots.
    Empty input gives an empty result. The added columns overwrite existing columns with the same names; all other
    columns, including strings of any length, pass through unchanged.
    """
    if n_shards < 1 or not 1 <= bits <= 12:
        raise ValueError(
            "Sharding needs at least one shard and 1 to 12 bits per dimension"
        )
    edges = run_concurrently(
        rows.sparkSession,
        *(partial(cell_edges, rows, name, bits) for name in dimensions),
    )
    coordinates = [
        _bucketize(column(name), column_edges, bits)
        for name, column_edges in zip(dimensions, edges)
    ]
    sort_keys = [F.col("curve_index"), row_key(id_column, rows.columns)]
    row_id_col = unique_column_name(rows, "place")
    indexed_df = rows.withColumn(
        "curve_index", hilbert_index(coordinates, bits)
    ).repartitionByRange(*sort_keys)
    sorted_df = materialize(
        indexed_df.sortWithinPartitions(*sort_keys).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    position, n_rows = _compute_global_positions(sorted_df, F.col(row_id_col))

    base_size, remainder = divmod(n_rows, n_shards)
    shard = F.when(
        position < remainder * (base_size + 1), _integer_divide(position, base_size + 1)
    )
    shard = shard.otherwise(_integer_divide(position - remainder, max(base_size, 1)))
    slot = position - shard * base_size - F.least(shard, F.lit(remainder))
    return sorted_df.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(
        row_id_col
    )


def _compute_global_positions(
    sorted_df: DataFrame, row_id: Column
) -> tuple[Column, int]:
    """Return the global row position and total row count, using the row counts of the sorted range partitions."""
    partition_id = F.shiftright(row_id, _ROW_INDEX_BITS)
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [0]
    for partition in range(max(counts, default=0) + 1):
        offsets.append(offsets[-1] + counts.get(partition, 0))
    return (
        array_literal(offsets, "array<bigint>")[partition_id]
        + row_id.bitwiseAND(2**_ROW_INDEX_BITS - 1),
        offsets[-1],
    )


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: ``n_rows`` and each dimension's ``_min`` and ``_max``."""
    bounds = [
        agg(column(name)).alias(f"{name}_{agg.__name__}")
        for name in dimensions
        for agg in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)
