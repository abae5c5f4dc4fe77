"""Full and incremental aggregation of one-to-many history tables per entity.

Every statistic has a fixed-size partial aggregate, so even an entity with billions of rows is reduced
map-side and shuffles only one row per task.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.sql import quoted
from tabrisk.operators.frames import (
    column,
    select_existing_columns,
    nan_to_null,
    require_columns,
    union_all,
    with_expressions,
)

# Force the standard deviation of equal values to 0, since merged partial means can differ in their last bit.
_AGGREGATES = {
    "sum": "coalesce(sum({x}), 0)",
    "mean": "avg({x})",
    "std": "stddev_samp({x}) * int(min({x}) < max({x}))",
    "min": "min({x})",
    "max": "max({x})",
    "count": "count({x})",
}
STATISTICS = tuple(_AGGREGATES)

# Per-column state for incremental aggregation, as (aggregate expression, merge expression).
_PARTIAL_AGGREGATES = {
    "count": ("count({x})", "coalesce({count}, 0) + coalesce({new_count}, 0)"),
    "sum": ("sum({x})", "coalesce({sum} + {new_sum}, {sum}, {new_sum})"),
    "total": (
        "sum(double({x}))",
        "coalesce({total} + {new_total}, {total}, {new_total})",
    ),
    "min": ("min({x})", "least({min}, {new_min})"),
    "max": ("max({x})", "greatest({max}, {new_max})"),
    "spread": (
        "var_pop({x}) * count({x})",
        "coalesce({spread} + {new_spread} + pow(try_divide({total}, {count}) - try_divide({new_total}, {new_count}), 2)"
        " * try_divide(double({count}) * {new_count}, {count} + {new_count}), {spread}, {new_spread})",
    ),
}

# Maps each statistic to (required partial aggregates, final expression).
_FINAL_AGGREGATES = {
    "sum": (["sum"], "coalesce({sum}, 0)"),
    "mean": (["count", "total"], "try_divide({total}, {count})"),
    "std": (
        ["count", "total", "spread", "min", "max"],
        "sqrt(try_divide({spread}, {count} - 1)) * int({min} < {max})",
    ),
    "min": (["min"], "{min}"),
    "max": (["max"], "{max}"),
    "count": (["count"], "{count}"),
}


@dataclass(frozen=True)
class Rollup:
    """Computes statistics per non-null key, as columns named ``<column>_<statistic>``.

    Supports sum, mean, std (sample), min, max and count, all of which ignore null and NaN. If a key has no
    values, sum and count are 0 and the others are null.
    """

    key: str
    statistics: Mapping[str, Sequence[str]]

    def __post_init__(self) -> None:
        unknown = sorted(
            {statistic for _, statistic in self._pairs()} - set(STATISTICS)
        )
        if unknown:
            raise ValueError(
                f"Unknown statistic(s) {', '.join(unknown)}; choose from {', '.join(STATISTICS)}"
            )

    @property
    def feature_names(self) -> list[str]:
        """The feature column names, in output order."""
        return [f"{name}_{statistic}" for name, statistic in self._pairs()]

    def apply(self, df: DataFrame) -> DataFrame:
        """Aggregate a batch or streaming DataFrame by key."""
        agg_exprs = (
            _AGGREGATES[statistic].format(x=quoted(name))
            for name, statistic in self._pairs()
        )
        return self._aggregate(df, dict(zip(self.feature_names, agg_exprs)))

    def mergeable(self, df: DataFrame) -> DataFrame:
        """Aggregate like ``apply``, and include the ``state__`` columns required by ``merge``."""
        agg_exprs = {self._rows_column: "count(*)"}
        for name in self.statistics:
            for partial, state_col in self._state_columns(name).items():
                agg_exprs[state_col] = _PARTIAL_AGGREGATES[partial][0].format(
                    x=quoted(name)
                )
        return self._with_features(self._aggregate(df, agg_exprs))

    def merge(
        self, existing_df: DataFrame, updates_df: DataFrame, how: str
    ) -> DataFrame:
        """Merge the aggregates in ``updates_df`` into ``existing_df``.

        Both must have the columns from ``mergeable``; ``existing_df`` may have more. ``how`` is the join type,
        which determines the keys retained. A key with no rows on either side keeps null statistics.
        """
        merge_exprs = {
            self._rows_column: _PARTIAL_AGGREGATES["sum"][1].format(
                **_get_merge_state_columns({"sum": self._rows_column})
            )
        }
        for name in self.statistics:
            state_cols = self._state_columns(name)
            merge_exprs.update(
                {
                    state_col: _PARTIAL_AGGREGATES[partial][1].format(
                        **_get_merge_state_columns(state_cols)
                    )
                    for partial, state_col in state_cols.items()
                }
            )
        new_state_df = select_existing_columns(
            updates_df, [self.key, *merge_exprs]
        ).toDF(self.key, *(f"new_{state_col}" for state_col in merge_exprs))
        merged_df = with_expressions(
            existing_df.join(new_state_df, self.key, how), merge_exprs
        )
        return self._with_features(
            select_existing_columns(merged_df, existing_df.columns)
        )

    @property
    def _rows_column(self) -> str:
        return f"state__{next(iter(self.statistics))}_rows"

    def _pairs(self) -> Iterator[tuple[str, str]]:
        return (
            (name, statistic)
            for name, statistics in self.statistics.items()
            for statistic in statistics
        )

    def _state_columns(self, name: str) -> dict[str, str]:
        partials = (
            partial
            for statistic in self.statistics[name]
            for partial in _FINAL_AGGREGATES[statistic][0]
        )
        return {partial: f"state__{name}_{partial}" for partial in partials}

    def _with_features(self, state_df: DataFrame) -> DataFrame:
        feature_exprs = {}
        for name, statistic in self._pairs():
            final_expr = _FINAL_AGGREGATES[statistic][1].format(
                **_get_merge_state_columns(self._state_columns(name))
            )
            feature_exprs[f"{name}_{statistic}"] = (
                f"IF({quoted(self._rows_column)} > 0, {final_expr}, NULL)"
            )
        return with_expressions(state_df, feature_exprs)

    def _aggregate(self, df: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
        require_columns(df, [self.key, *self.statistics], "The rollup")
        return (
            nan_to_null(select_existing_columns(df, [self.key, *self.statistics]))
            .filter(f"{quoted(self.key)} IS NOT NULL")
            .groupBy(quoted(self.key))
            .agg(
                *(
                    F.expr(f"{agg_expr} AS {quoted(name)}")
                    for name, agg_expr in agg_exprs.items()
                )
            )
        )


def _get_merge_state_columns(state_cols: Mapping[str, str]) -> dict[str, str]:
    return {
        f"{prefix}{partial}": quoted(f"{prefix}{state_col}")
        for partial, state_col in state_cols.items()
        for prefix in ("", "new_")
    }


def most_frequent_category(
    df: DataFrame, key: str, category_col: str, output_col: str
) -> DataFrame:
    """Return each key's non-null mode as ``output_col``, with its count as ``n_rows``. Ties go to the smallest value."""
    grouped = (
        df.select(column(key), column(category_col).alias("category"))
        .dropna()
        .groupBy(column(key), "category")
    )
    mode_expr = F.min(F.struct((-F.col("count")).alias("fewer"), "category"))
    return (
        grouped.count()
        .groupBy(column(key))
        .agg(mode_expr.alias("best"))
        .select(
            column(key),
            F.col("best.category").alias(output_col),
            (-F.col("best.fewer")).alias("n_rows"),
        )
    )


def join_rollups(
    parent_df: DataFrame, key: str, rollups: Iterable[DataFrame]
) -> DataFrame:
    """Left-join rollups to the parent table. Unmatched parent rows get nulls, even for counts."""
    return reduce(lambda acc, rollup: acc.join(rollup, key, "left"), rollups, parent_df)


def combine_rollups(key: str, rollups: Iterable[DataFrame]) -> DataFrame:
    """Combine rollups into one row per key, equivalent to a multi-way full outer join but with a single shuffle.

    Each rollup must have one row per key and share no other columns with the rest. Its columns are packed into
    a struct so that shuffled rows do not carry a null for every column of the other rollups.
    """
    packed = {
        f"_rollup{i}": (
            rollup,
            F.struct(*(column(name) for name in rollup.columns if name != key)),
        )
        for i, rollup in enumerate(rollups)
    }
    unioned_df = union_all(
        rollup.select(column(key), struct_col.alias(name))
        for name, (rollup, struct_col) in packed.items()
    )
    combined_df = unioned_df.groupBy(column(key)).agg(
        *(F.max(name).alias(name) for name in packed)
    )
    return combined_df.select(column(key), *(f"{name}.*" for name in packed))
