"""Rule-based DataFrame cleaning.

The stages run in a fixed order: select columns, map codes, impute missing values, parse currency strings, group
rare categories, cast, clip. ``clean`` computes all statistics from its input. A fitted ``Cleaner`` stores the
statistics, so new rows are cleaned consistently regardless of the batch they arrive in.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.draws import DEFAULT_SEED
from tabrisk.functions.scalars import (
    clip,
    cast_value,
    array_literal,
    lookup,
    parse_money,
    replace_values,
)
from tabrisk.operators.batches import BATCH_COLUMN, batch_columns, batch_value_sql
from tabrisk.operators.categories import CategoryValues, group_by_category
from tabrisk.operators.frames import (
    column,
    select_existing_columns,
    nan_to_null,
    require_columns,
)
from tabrisk.operators.imputation import (
    Imputer,
    drop_null_rows,
    missing_text_to_null,
    get_columns_by_strategy,
)
from tabrisk.operators.quantiles import as_fraction, batch_quantiles, exact_quantiles
from tabrisk.runtime import checkpoint

log = logging.getLogger(__name__)

Bounds = Sequence[float | None]


@dataclass(frozen=True)
class CleaningRules:
    """Per-column cleaning rules. Rules for missing columns are skipped, except ``rare`` and ``casts``.

    Attributes:
        keep: Feature columns to select, in order; ``None`` selects all. The key and label are always retained.
        lookups: ``{column: {code: value}}`` where unmapped codes become null.
        replacements: ``{column: {code: value}}`` where unmapped codes are left unchanged.
        fills: ``{column: rule}`` as in ``imputation``; ``None`` skips imputation and preserves 'NaN' strings.
        money: Columns of currency strings such as '$1,234.50'.
        rare: ``{column: (percent, name)}``: categories with a frequency at or below ``percent`` become ``name``.
        casts: ``{column: 'int' | 'float' | 'str' | 'bool'}``.
        clips: ``{column: (lower, upper)}`` as percentiles from 0 to 100; either may be ``None``.
    """

    keep: Sequence[str] | None = None
    lookups: Mapping[str, Mapping[Any, Any]] = field(default_factory=dict)
    replacements: Mapping[str, Mapping[Any, Any]] = field(default_factory=dict)
    fills: Mapping[str, Any] | None = None
    money: Sequence[str] = ()
    rare: Mapping[str, tuple[float, Any]] = field(default_factory=dict)
    casts: Mapping[str, str] = field(default_factory=dict)
    clips: Mapping[str, Bounds] = field(default_factory=dict)

    def keeping_gaps(self) -> "CleaningRules":
        """Return a copy with imputation and casting disabled, for missing-value analysis."""
        return replace(self, fills=None, casts={})

    @property
    def required(self) -> list[str]:
        """Columns in which a missing value causes the row to be dropped."""
        return get_columns_by_strategy(self.fills or {}, "drop")


@dataclass(frozen=True)
class Cleaner:
    """Cleaning rules and their fitted per-batch statistics.

    ``carried`` lists the non-feature passthrough columns, such as the key and label.
    """

    rules: CleaningRules
    carried: Sequence[str]
    imputer: Imputer | None
    frequent: CategoryValues | None
    bounds: Mapping[str, Sequence[Bounds]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        rules: CleaningRules,
        key: str,
        label: str | None = None,
        seed: int = DEFAULT_SEED,
        n_batches: int = 1,
    ) -> "Cleaner":
        """Fit each stage on the output of the preceding stages."""
        passthrough_cols = [key, *([label] if label else []), *batch_columns(n_batches)]
        df = _select_and_map(df, rules, passthrough_cols)
        if missing_cols := sorted(set(rules.keep or ()) - set(df.columns)):
            log.warning(
                "The keep list names the absent column(s) %s", ", ".join(missing_cols)
            )
        require_columns(df, rules.rare, "A rare-category rule")
        require_columns(df, rules.casts, "A cast rule")
        imputer = (
            None
            if rules.fills is None
            else Imputer.fit(df, rules.fills, key, seed, n_batches)
        )

        df = select_existing_columns(
            df, [*passthrough_cols, *rules.required, *rules.rare, *rules.clips]
        )
        df = parse_money_columns(imputer.transform(df) if imputer else df, rules.money)
        threshold_percents = {
            name: percent for name, (percent, _) in rules.rare.items()
        }
        frequent = (
            frequent_categories(df, threshold_percents, key, n_batches)
            if threshold_percents
            else None
        )
        casts = {
            name: target_type
            for name, target_type in rules.casts.items()
            if name in rules.clips
        }
        df = coerce_types(_replace_rare_categories(df, rules.rare, frequent), casts)
        return cls(
            rules,
            passthrough_cols,
            imputer,
            frequent,
            percentile_bounds(df, rules.clips, n_batches),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Clean a DataFrame using the fitted statistics. Each row is transformed independently."""
        df = _select_and_map(df, self.rules, self.carried)
        df = parse_money_columns(
            self.imputer.transform(df) if self.imputer else df, self.rules.money
        )
        df = coerce_types(
            _replace_rare_categories(df, self.rules.rare, self.frequent),
            self.rules.casts,
        )
        return clip_to_bounds(df, self.bounds)


def clean(
    df: DataFrame,
    rules: CleaningRules,
    key: str,
    label: str | None = None,
    seed: int = DEFAULT_SEED,
    n_batches: int = 1,
) -> DataFrame:
    """Fit and apply a ``Cleaner``. The input is scanned several times, so materialize it if it is expensive."""
    return Cleaner.fit(df, rules, key, label, seed, n_batches).transform(df)


def select_retained_rows(
    df: DataFrame, rules: CleaningRules, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols`` for the rows that cleaning retains, without computing any statistics."""
    if rules.required:
        df = drop_null_rows(
            _select_and_map(df, rules, passthrough_cols), rules.required
        )
    return select_existing_columns(df, passthrough_cols)


def _select_and_map(
    df: DataFrame, rules: CleaningRules, passthrough_cols: Sequence[str]
) -> DataFrame:
    if rules.keep is not None:
        df = select_existing_columns(df, [*passthrough_cols, *rules.keep])
    df = nan_to_null(df)
    mapped_cols = {}
    for mappings, map_fn in (
        (rules.replacements, replace_values),
        (rules.lookups, lookup),
    ):
        for name in mappings.keys() & set(df.columns) - set(passthrough_cols):
            mapped_cols[name] = map_fn(
                mapped_cols.get(name, column(name)),
                mappings[name],
                df.schema[name].dataType,
            )
    df = df.withColumns(mapped_cols) if mapped_cols else df
    return df if rules.fills is None else missing_text_to_null(df)


def parse_money_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse currency strings in the given columns as numbers, skipping missing columns."""
    parsed_cols = {
        name: parse_money(column(name)) for name in names if name in df.columns
    }
    return df.withColumns(parsed_cols) if parsed_cols else df


def coerce_types(df: DataFrame, casts: Mapping[str, str]) -> DataFrame:
    """Cast columns to their target types. Raise an error for a missing column or an unknown type."""
    require_columns(df, casts, "A cast rule")
    cast_cols = {
        name: cast_value(column(name), df.schema[name].dataType, target_type)
        for name, target_type in casts.items()
    }
    return df.withColumns(cast_cols) if cast_cols else df


def frequent_categories(
    df: DataFrame, threshold_percents: Mapping[str, float], key: str, n_batches: int = 1
) -> CategoryValues:
    """Return counts for the categories that exceed the given percentage of each column's non-null values.

    Storing frequent categories instead of rare ones limits their number to 100 / percent and treats unseen
    categories as rare.
    """
    counts_df = checkpoint(
        group_by_category(df, list(threshold_percents), n_batches)
        .agg(F.count("*").alias("value"))
        .dropna()
    )
    fractions = [as_fraction(percent) / 100 for percent in threshold_percents.values()]
    count_thresholds = [[0] * n_batches for _ in fractions]
    for col_idx, batch, n_values in (
        counts_df.groupBy("column_no", BATCH_COLUMN).sum("value").collect()
    ):
        count_thresholds[col_idx][batch] = math.floor(fractions[col_idx] * n_values)
    threshold = array_literal(count_thresholds, "array<array<bigint>>")[
        F.col("column_no")
    ][F.col(BATCH_COLUMN)]
    return CategoryValues.of(
        counts_df.filter(F.col("value") > threshold),
        list(threshold_percents),
        key,
        n_batches,
    )


def _replace_rare_categories(
    df: DataFrame,
    rules: Mapping[str, tuple[float, Any]],
    frequent: CategoryValues | None,
) -> DataFrame:
    if frequent is None:
        return df
    count_cols = {name: f"_count_{col_idx}" for col_idx, name in enumerate(rules)}
    replaced_cols = {}
    for name, (_, replacement) in rules.items():
        value = (
            column(name).cast("string")
            if isinstance(replacement, str)
            else column(name)
        )
        replaced_cols[name] = F.when(
            value.isNotNull() & F.col(count_cols[name]).isNull(), replacement
        ).otherwise(value)
    return (
        frequent.attach(df, list(count_cols.values()))
        .withColumns(replaced_cols)
        .drop(*count_cols.values())
    )


def percentile_bounds(
    df: DataFrame, percentiles: Mapping[str, Bounds], n_batches: int
) -> dict[str, list[Bounds]]:
    """Compute exact lower and upper percentile values per column and batch, skipping missing columns."""
    requested = {
        name: [p for p in pair if p is not None]
        for name, pair in percentiles.items()
        if name in df.columns
    }
    quantiles = batch_quantiles(
        df,
        {name: [as_fraction(p) / 100 for p in requested[name]] for name in requested},
        n_batches,
    )
    return {
        name: [
            [dict(zip(requested[name], values)).get(p) for p in percentiles[name]]
            for values in quantiles[name]
        ]
        for name in requested
    }


def clip_to_bounds(df: DataFrame, bounds: Mapping[str, Sequence[Bounds]]) -> DataFrame:
    """Winsorize columns using per-batch bounds, skipping missing columns."""
    clipped_cols = {
        name: clip(
            column(name),
            *(
                F.expr(batch_value_sql(bound_values))
                for bound_values in zip(*batch_bounds)
            ),
        )
        for name, batch_bounds in bounds.items()
        if name in df.columns
    }
    return df.withColumns(clipped_cols) if clipped_cols else df


def trim_quantiles(df: DataFrame, name: str, lower: float, upper: float) -> DataFrame:
    """Filter to rows between two exact quantiles, inclusive, and add ``lower_bound`` and ``upper_bound`` columns."""
    low, high = (
        F.lit(bound).cast("double")
        for bound in exact_quantiles(df, {name: [lower, upper]})[name]
    )
    return df.filter(column(name).between(low, high)).withColumns(
        {"lower_bound": low, "upper_bound": high}
    )
