"""Lookup joins that adapt to the size of the lookup table and to skew in the join key.

A tiny table is inlined in the query plan and needs no join. A larger one is broadcast if its measured
size allows. Anything else uses a shuffle join, with hot keys salted to spread their rows over many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabrisk.functions import sql
from tabrisk.functions.scalars import array_literal
from tabrisk.operators.frames import column

INLINE_LIMIT_BYTES = 256 * 2**10
BROADCAST_LIMIT_BYTES = 64 * 2**20

# Estimated overhead per entry, excluding its string data.
ENTRY_BYTES = 128

HOT_KEY_FRACTION = 0.001
NUM_SALT_BUCKETS = 1024

MAX_KEY_RANGES = 8


@dataclass(frozen=True)
class InlineTable:
    """A small mapping from string ``entries`` (one may be ``None``) to ``values`` of the SQL type ``value_type``."""

    entries: Sequence[str | None]
    values: Sequence[Any]
    value_type: str

    def value_of(self, entry: Column) -> Column:
        """Return the value for ``entry``, or null if there is no match."""
        position = F.array_position(array_literal(self.entries, "array<string>"), entry)
        if None in self.entries:
            position = F.coalesce(position, F.lit(self.entries.index(None) + 1))
        return F.get(
            array_literal(self.values, f"array<{self.value_type}>"),
            position.cast("int") - 1,
        )


@dataclass(frozen=True)
class LookupTable:
    """A DataFrame of ``entry`` and ``value`` columns, with its measured size. ``entry`` may be null."""

    rows: DataFrame
    n_bytes: int

    @property
    def is_tiny(self) -> bool:
        """Whether the table is small enough to convert to an ``InlineTable``."""
        return self.n_bytes <= INLINE_LIMIT_BYTES

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= BROADCAST_LIMIT_BYTES


def with_lookup_columns(
    df: DataFrame,
    key: str,
    lookups: Mapping[str, tuple[Column, InlineTable | LookupTable]],
) -> DataFrame:
    """Add a column for each ``{name: (entry, table)}``, holding the table's value for the entry, or null.

    ``key`` is a column that identifies each row; it is hashed to salt hot keys in a shuffle join.
    """
    result_df, inline_columns = df, {}
    for name, (entry, table) in lookups.items():
        if isinstance(table, InlineTable):
            inline_columns[name] = table.value_of(entry)
            continue
        lookup_df = table.rows.selectExpr(
            "entry AS _entry", f"value AS {sql.quoted(name)}"
        )
        join_condition = entry.eqNullSafe(F.col("_entry"))
        if table.is_small:
            lookup_df = F.broadcast(lookup_df)
        else:
            hot_hashes = _find_hot_key_hashes(df, entry)
            lookup_df = lookup_df.withColumn(
                "_salt",
                F.explode(
                    F.sequence(
                        F.lit(0), _salt_bucket_count(F.col("_entry"), hot_hashes) - 1
                    )
                ),
            )
            join_condition &= F.pmod(
                F.xxhash64(column(key)), _salt_bucket_count(entry, hot_hashes)
            ) == F.col("_salt")
        result_df = result_df.join(lookup_df, join_condition, "left").drop(
            "_entry", "_salt"
        )
    return result_df.withColumns(inline_columns) if inline_columns else result_df


def _find_hot_key_hashes(df: DataFrame, entry: Column) -> list[int]:
    """Return at most ``1 / HOT_KEY_FRACTION`` hashes, including those of all keys above that fraction of rows."""
    return (
        df.select(F.xxhash64(entry).alias("hash"))
        .freqItems(["hash"], HOT_KEY_FRACTION)
        .first()[0]
    )


def _salt_bucket_count(entry: Column, hot_hashes: Sequence[int]) -> Column:
    return F.when(
        F.array_contains(array_literal(hot_hashes, "array<bigint>"), F.xxhash64(entry)),
        NUM_SALT_BUCKETS,
    ).otherwise(1)


@dataclass(frozen=True)
class KeyFilter:
    """Prunes a large table at scan time, before it is joined with a change set that touches few of its keys."""

    keys: DataFrame
    n_keys: int
    ranges: Sequence[tuple[Any, Any]]

    @classmethod
    def of(cls, changes_df: DataFrame, key: str) -> "KeyFilter":
        """Build a filter from the keys of ``changes_df``, which should be cheap to scan.

        Integer keys are covered by a few ranges that exclude the widest gaps, so that one old id among many new
        ones does not widen the filter to the whole table.
        """
        keys_df = changes_df.select(column(key)).dropna()
        is_integer = isinstance(keys_df.schema[key].dataType, IntegralType)
        # Log-scale buckets, each 0.4% wide; roughly 20,000 of them cover all 64-bit integers.
        bucket = F.rint(256 * F.asinh(column(key))) if is_integer else F.lit(0.0)
        bucket_stats = (
            keys_df.groupBy(bucket)
            .agg(F.min(column(key)), F.max(column(key)), F.count("*"))
            .collect()
        )
        _, mins, maxes, counts = (
            zip(*sorted(bucket_stats)) if bucket_stats else [()] * 4
        )
        splits = sorted(
            nlargest(
                MAX_KEY_RANGES - 1,
                range(1, len(mins)),
                key=lambda i: mins[i] - maxes[i - 1],
            )
        )
        ranges = [
            (mins[start], maxes[stop - 1])
            for start, stop in pairwise([0, *splits, len(mins)])
            if stop
        ]
        return cls(keys_df, sum(counts), ranges)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to the key ranges, then to the exact keys if they can be broadcast; otherwise extra rows may remain."""
        (key,) = self.keys.columns
        in_range_df = df.filter(
            reduce(
                or_,
                (column(key).between(*bounds) for bounds in self.ranges),
                F.lit(False),
            )
        )
        if self.n_keys * ENTRY_BYTES > BROADCAST_LIMIT_BYTES:
            return in_range_df
        return in_range_df.join(
            F.broadcast(self.keys.toDF("_key")),
            column(key) == F.col("_key"),
            "left_semi",
        )


def broadcast_if_small(
    df: DataFrame, n_rows: int, row_bytes: int = ENTRY_BYTES
) -> DataFrame:
    """Add a broadcast hint if the size estimated from the row count is within the broadcast limit."""
    return F.broadcast(df) if n_rows * row_bytes <= BROADCAST_LIMIT_BYTES else df
