"""Missing-value imputation using ordered rules.

A rule is 'drop' (drop the row), 'mean', 'median', 'mode', 'prior' (sample from the observed values), or any other
value, which is used as a constant fill. Statistics are computed on the rows remaining after earlier drop rules,
so rules between two drops share their passes over the data. Each statistic is a list with one value per batch.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabrisk.functions import sql
from tabrisk.functions.draws import DEFAULT_SEED, uniform_index
from tabrisk.operators.batches import (
    BATCH_COLUMN,
    batch_number_sql,
    batch_value_sql,
    unstack,
)
from tabrisk.operators.frames import column, nan_to_null, with_expressions
from tabrisk.operators.lookup import ENTRY_BYTES, LookupTable
from tabrisk.operators.ordering import materialize_ranges, with_running_totals
from tabrisk.operators.quantiles import batch_quantiles
from tabrisk.runtime import checkpoint, map_concurrently

STRATEGIES = ("drop", "mean", "median", "mode", "prior")
MISSING_TEXT = "NaN"

_BLOCKS_PER_STRIDE = 65536


def missing_text_to_null(rows: DataFrame) -> DataFrame:
    """Replace the exact string 'NaN' with null in all string columns."""
    string_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    )
    return with_expressions(
        rows,
        {name: f"nullif({sql.quoted(name)}, '{MISSING_TEXT}')" for name in string_cols},
    )


def means(
    rows: DataFrame, names: Sequence[str], n_batches: int = 1
) -> dict[str, list[float | None]]:
    """Compute the mean of each column in a single pass."""
    means_sql = sql.array(f"avg({sql.as_double(name)})" for name in names)
    means_by_batch = dict(
        rows.groupBy(F.expr(f"int({batch_number_sql(n_batches)})"))
        .agg(F.expr(means_sql))
        .collect()
    )
    padded_means = [
        means_by_batch.get(batch) or [None] * len(names) for batch in range(n_batches)
    ]
    return dict(zip(names, map(list, zip(*padded_means))))


def medians(
    rows: DataFrame, names: Sequence[str], n_batches: int = 1
) -> dict[str, list[float | None]]:
    """Compute the exact, interpolated median of each column."""
    quantiles = batch_quantiles(rows, {name: [0.5] for name in names}, n_batches)
    return {name: [median for (median,) in quantiles[name]] for name in names}


def modes(
    rows: DataFrame, names: Sequence[str], n_batches: int = 1
) -> dict[str, list[Any]]:
    """Compute each column's most frequent non-null value in a single pass, breaking ties by smallest value."""
    aliases = [f"c{col_idx}" for col_idx in range(len(names))]
    values_df = rows.selectExpr(
        batch_number_sql(n_batches), *map(sql.quoted, names)
    ).toDF(BATCH_COLUMN, *aliases)
    counts_df = values_df.groupingSets(
        [[BATCH_COLUMN, alias] for alias in aliases], BATCH_COLUMN, *aliases
    ).count()
    mode_exprs = (
        F.expr(
            f"min(IF({alias} IS NULL, NULL, struct(-count, {alias} AS value))).value"
        )
        for alias in aliases
    )
    modes_by_series = {
        col_idx * n_batches + batch: mode
        for batch, *batch_modes in counts_df.groupBy(BATCH_COLUMN)
        .agg(*mode_exprs)
        .collect()
        for col_idx, mode in enumerate(batch_modes)
    }
    return unstack(modes_by_series, names, n_batches)


@dataclass(frozen=True)
class Prior:
    """A column's empirical distribution, stored so that it can be sampled with an equi-join.

    Each value is assigned a contiguous range of positions, one per occurrence, ordered by batch. Positions are split
    into roughly one block per distinct value, and ``table`` maps each block to the values whose ranges overlap it.
    Sampling picks a position and joins to about two candidates in its block, regardless of data skew.
    """

    table: LookupTable
    n_observed: Sequence[int]
    block_size: int

    @classmethod
    def fit(cls, rows: DataFrame, name: str, n_batches: int = 1) -> "Prior":
        """Compute the empirical distribution of a column."""
        sort_cols = [BATCH_COLUMN, "observed"]
        values_df = (
            rows.selectExpr(batch_number_sql(n_batches), sql.quoted(name))
            .toDF(*sort_cols)
            .dropna()
        )
        batch_counts = {
            f"n{batch}": F.expr(f"IF({BATCH_COLUMN} = {batch}, count, 0)")
            for batch in range(n_batches)
        }
        ranges_df, totals = with_running_totals(
            materialize_ranges(values_df.groupBy(*sort_cols).count(), sort_cols),
            sort_cols,
            {"stop": "count", "n": F.lit(1), **batch_counts},
        )
        block_size = totals["stop"] // totals["n"] if totals["n"] else 1
        first_block = f"(stop - count) DIV {block_size}"
        last_block = f"(stop - 1) DIV {block_size}"
        # Use two nested sequences because a very frequent value can span more blocks than the maximum array size.
        blocks_df = checkpoint(
            ranges_df.selectExpr(
                "*",
                f"explode(sequence({first_block}, {last_block}, {_BLOCKS_PER_STRIDE})) AS stride",
            ).selectExpr(
                f"explode(sequence(stride, least(stride + {_BLOCKS_PER_STRIDE - 1}, {last_block}))) AS entry",
                "struct(stop - count AS start, stop, observed) AS value",
            )
        )
        (n_bytes,) = blocks_df.selectExpr(
            f"sum(octet_length(string(value.observed)) + {ENTRY_BYTES})"
        ).collect()[0]
        return cls(
            LookupTable(blocks_df, n_bytes or 0),
            [totals[count_col] for count_col in batch_counts],
            block_size,
        )

    def fill(self, rows: DataFrame, name: str, key: str, seed: int) -> DataFrame:
        """Fill the column's nulls with deterministic per-row samples. Nulls remain if no values were observed."""
        batch_offset = F.expr(
            batch_value_sql(list(accumulate(self.n_observed[:-1], initial=0)))
        )
        n_observed = F.expr(
            f"bigint({batch_value_sql([n or None for n in self.n_observed])})"
        )
        position = batch_offset + uniform_index(
            column(key), n_observed, f"prior of {name}", seed
        )
        blocks_df = self.table.rows.selectExpr("entry AS _block", "value AS _span")
        join_condition = (
            (
                F.call_function("div", position, F.lit(self.block_size))
                == F.col("_block")
            )
            & (position >= F.col("_span.start"))
            & (position < F.col("_span.stop"))
        )
        joined_df = rows.join(
            F.broadcast(blocks_df) if self.table.is_small else blocks_df,
            join_condition,
            "left",
        )
        return joined_df.withColumn(
            name, F.coalesce(column(name), F.col("_span.observed"))
        ).drop("_block", "_span")


def priors(
    rows: DataFrame, names: Sequence[str], n_batches: int = 1
) -> dict[str, Prior]:
    """Compute the empirical distribution of each column."""
    return map_concurrently(
        rows.sparkSession, names, lambda name: Prior.fit(rows, name, n_batches)
    )


_FILL_VALUE_ESTIMATORS = {
    "mean": means,
    "median": medians,
    "mode": modes,
    "prior": priors,
}


@dataclass(frozen=True)
class Imputer:
    """Drops rows with nulls in required columns and imputes other columns from fitted values or distributions.

    Only null is treated as missing; ``impute`` and ``Cleaner`` convert other missing-value markers to null first.
    """

    required: Sequence[str]
    fills: Mapping[str, Sequence[Any]]
    priors: Mapping[str, Prior]
    widened: Sequence[str]
    key: str
    seed: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        rules: Mapping[str, Any],
        key: str,
        seed: int = DEFAULT_SEED,
        n_batches: int = 1,
    ) -> "Imputer":
        """Compute the required statistics. Skip missing columns, and mean or median rules on non-numeric columns."""
        rules = {
            name: rule
            for name, rule in rules.items()
            if _is_rule_applicable(rows, name, rule)
        }
        fill_values = {
            name: [rule] for name, rule in rules.items() if rule not in STRATEGIES
        }
        for filtered_df, rule_group in _split_at_drop_rules(rows, rules):
            fill_values.update(_compute_fill_values(filtered_df, rule_group, n_batches))
        fitted_priors = {
            name: fill_values.pop(name)
            for name in get_columns_by_strategy(rules, "prior")
        }
        widened_cols = [
            name for name, rule in rules.items() if _needs_double(rows, name, rule)
        ]
        return cls(
            get_columns_by_strategy(rules, "drop"),
            fill_values,
            fitted_priors,
            widened_cols,
            key,
            seed,
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Apply drop and fill rules, preserving non-null values. Fractional fills widen integer columns to double."""
        dtypes = {
            name: "double" if name in self.widened else data_type
            for name, data_type in rows.dtypes
        }
        fill_exprs = {
            name: f"coalesce(CAST({sql.quoted(name)} AS {dtypes[name]}), CAST({batch_value_sql(fill_values)} AS {dtypes[name]}))"
            for name, fill_values in self.fills.items()
            if name in dtypes
        }
        rows = with_expressions(drop_null_rows(rows, self.required), fill_exprs)
        for name, prior in self.priors.items():
            if name in dtypes:
                rows = prior.fill(rows, name, self.key, self.seed)
        return rows


def impute(
    rows: DataFrame, rules: Mapping[str, Any], key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit and apply an ``Imputer`` on the same data, treating null, NaN and the string 'NaN' as missing."""
    rows = missing_text_to_null(nan_to_null(rows))
    return Imputer.fit(rows, rules, key, seed).transform(rows)


def drop_null_rows(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns, skipping missing columns."""
    existing_cols = [sql.quoted(name) for name in names if name in rows.columns]
    return rows.dropna(subset=existing_cols) if existing_cols else rows


def get_columns_by_strategy(rules: Mapping[str, Any], strategy: str) -> list[str]:
    """Return the columns that use the given imputation strategy."""
    return [name for name, rule in rules.items() if rule == strategy]


def _is_numeric(rows: DataFrame, name: str) -> bool:
    return isinstance(rows.schema[name].dataType, NumericType)


def _is_rule_applicable(rows: DataFrame, name: str, rule: Any) -> bool:
    if name not in rows.columns:
        return False
    if isinstance(rule, str) and rule not in STRATEGIES and _is_numeric(rows, name):
        raise ValueError(
            f"{rule!r} is neither a strategy ({', '.join(STRATEGIES)}) nor a number to fill {name} with"
        )
    return rule not in ("mean", "median") or _is_numeric(rows, name)


def _needs_double(rows: DataFrame, name: str, rule: Any) -> bool:
    is_fractional = isinstance(rule, float) and not rule.is_integer()
    return _is_numeric(rows, name) and (is_fractional or rule in ("mean", "median"))


def _split_at_drop_rules(
    rows: DataFrame, rules: Mapping[str, Any]
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    rule_group: dict[str, Any] = {}
    for name, rule in rules.items():
        if rule == "drop":
            yield rows, rule_group
            rows = drop_null_rows(rows, [name])
            rule_group = {}
        else:
            rule_group[name] = rule
    yield rows, rule_group


def _compute_fill_values(
    rows: DataFrame, rules: Mapping[str, Any], n_batches: int
) -> dict[str, Any]:
    strategies = [
        strategy for strategy in _FILL_VALUE_ESTIMATORS if strategy in rules.values()
    ]
    fills_by_strategy = map_concurrently(
        rows.sparkSession,
        strategies,
        lambda strategy: _FILL_VALUE_ESTIMATORS[strategy](
            rows, get_columns_by_strategy(rules, strategy), n_batches
        ),
    )
    return {
        name: fill_values
        for fills_by_column in fills_by_strategy.values()
        for name, fill_values in fills_by_column.items()
    }
