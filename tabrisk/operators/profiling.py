"""Exploratory profiling reports for a feature table. Each returns a small DataFrame for plotting.

Most reports scan the input more than once, so it should be stored or materialized.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions import sql
from tabrisk.functions.scalars import array_literal
from tabrisk.operators.batches import stack_numeric_columns
from tabrisk.operators.frames import (
    column,
    create_small_dataframe,
    string_at_index,
    unpivot_features,
)
from tabrisk.operators.imputation import means
from tabrisk.operators.ordering import rank_top_n
from tabrisk.operators.quantiles import RankSelector, exact_quantiles, quantile_position

# Precision for ranking and comparing correlations. Further digits only reflect floating-point summation order.
DECIMALS = 9


def _aggregate_per_feature(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate each feature's values, exposed as ``x``. Returns one row per feature, even for empty input."""
    unpivoted_df = unpivot_features(df, id_cols, features).withColumnRenamed(
        "feature_value", "x"
    )
    features_df = create_small_dataframe(
        df.sparkSession, enumerate(features), "feature_no int, feature string"
    )
    return features_df.join(
        unpivoted_df.groupBy("feature_no").agg(*map(F.expr, agg_exprs)),
        "feature_no",
        "left",
    )


_SAMPLE_STD = "stddev_samp(x) * int(min(x) < max(x))"


def describe(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each feature."""
    quantiles = exact_quantiles(df, dict.fromkeys(features, [0.25, 0.5, 0.75]))
    quartiles = array_literal(
        [quantiles[name] for name in features], "array<array<double>>"
    )[F.col("feature_no")]
    agg_exprs = [
        "count(x) AS n",
        "avg(x) AS mean",
        f"{_SAMPLE_STD} AS std",
        "min(x) AS low",
        "max(x) AS high",
    ]
    stats_df = _aggregate_per_feature(df, features, [], *agg_exprs)
    return stats_df.withColumn("quartiles", quartiles).selectExpr(
        "feature",
        "coalesce(n, 0) AS n_values",
        "mean AS mean_value",
        "std AS std_value",
        "low AS min_value",
        "quartiles[0] AS p25",
        "quartiles[1] AS p50",
        "quartiles[2] AS p75",
        "high AS max_value",
    )


def missing_profile(
    df: DataFrame, features: Sequence[str], n_top: int = 15
) -> DataFrame:
    """Rank the features that contain nulls by null count; ``is_top`` flags the first ``n_top``."""
    null_counts = sql.array(
        f"count(*) - count({sql.quoted(name)})" for name in features
    )
    missing_df = (
        df.selectExpr("count(*) AS n_rows", f"{null_counts} AS counts")
        .selectExpr("n_rows", "posexplode(counts) AS (feature_no, n_missing)")
        .filter("n_missing > 0")
        .withColumn("feature", string_at_index(features, "feature_no"))
        .selectExpr("feature", "n_missing", "n_missing / n_rows AS missing_share")
    )
    ranked_df = rank_top_n(missing_df, [F.desc("n_missing"), "feature"], len(features))
    return ranked_df.withColumn("is_top", F.col("place") <= n_top)


def missing_correlation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise correlations of null indicators, excluding features that are never or always null."""
    names = sorted(features)
    if len(names) < 2:
        return create_small_dataframe(
            df.sparkSession,
            [],
            "feature_a string, feature_b string, r double, n_both_missing long",
        )
    flag_cols = [f"gap{i}" for i in range(len(names))]
    patterns_df = (
        df.selectExpr(*(f"{sql.quoted(name)} IS NULL" for name in names))
        .toDF(*flag_cols)
        .groupBy(*flag_cols)
        .count()
    )
    pairs = sql.array(
        f"struct({a} AS a, {b} AS b, gap{a} AS gap_a, gap{b} AS gap_b)"
        for a, b in combinations(range(len(names)), 2)
    )
    counts_df = (
        patterns_df.selectExpr("count", f"inline({pairs})")
        .groupBy("a", "b")
        .agg(
            F.expr("double(sum(count)) AS n"),
            F.expr("double(sum(IF(gap_a, count, 0))) AS n_a"),
            F.expr("double(sum(IF(gap_b, count, 0))) AS n_b"),
            F.expr("sum(IF(gap_a AND gap_b, count, 0)) AS n_both_missing"),
        )
    )
    covariance = "n_both_missing * (n - n_a - n_b + n_both_missing) - (n_a - n_both_missing) * (n_b - n_both_missing)"
    return counts_df.select(
        string_at_index(names, "a").alias("feature_a"),
        string_at_index(names, "b").alias("feature_b"),
        F.expr(
            f"try_divide({covariance}, sqrt((n_a * (n - n_a)) * (n_b * (n - n_b)))) AS r"
        ),
        "n_both_missing",
    ).filter("r IS NOT NULL")


_PAIR_SUM_COLUMNS = ("n", "sum_a", "sum_b", "squares_a", "squares_b", "products")


def _compute_pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's sums for each column pair over pairwise-complete rows, using matrix products."""
    sums = None
    for batch in batches:
        values = np.stack(
            [array.to_numpy(zero_copy_only=False) for array in batch.columns]
        )
        missing = np.isnan(values)
        values[missing] = 0.0
        present = 1.0 - missing
        batch_sums = np.stack(
            [
                present @ present.T,
                values @ present.T,
                values**2 @ present.T,
                values @ values.T,
            ]
        )
        sums = batch_sums if sums is None else sums + batch_sums
    if sums is not None:
        counts, totals, squares, products = sums
        a, b = np.triu_indices(len(counts), 1)
        pair_sums = [
            counts[a, b],
            totals[a, b],
            totals[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
        yield pa.record_batch(
            [a.astype(np.int32), b.astype(np.int32), *pair_sums],
            names=["a", "b", *_PAIR_SUM_COLUMNS],
        )


def correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` and ``n_rows`` for each feature pair, using rows where both are present.

    ``r`` is null if either feature is constant over those rows. Each task shuffles one row per pair.
    """
    names = sorted(features)
    centered_exprs = (
        f"{sql.as_double(name)} - {sql.number(mean or 0.0)}"
        for name, (mean,) in means(df, names).items()
    )
    sums_df = (
        df.selectExpr(*(f"{expr} AS x{i}" for i, expr in enumerate(centered_exprs)))
        .mapInArrow(
            _compute_pair_sums,
            "a int, b int, "
            + ", ".join(f"{name} double" for name in _PAIR_SUM_COLUMNS),
        )
        .groupBy("a", "b")
        .agg(*(F.sum(name).alias(name) for name in _PAIR_SUM_COLUMNS))
        .selectExpr(
            "*",
            *(
                f"squares_{s} - try_divide(sum_{s} * sum_{s}, n) AS spread_{s}"
                for s in "ab"
            ),
        )
    )
    # A constant feature's sum of squared deviations is only rounding error, far below this relative tolerance.
    both_vary = "spread_a > 1e-11 * squares_a AND spread_b > 1e-11 * squares_b"
    r = "(products - sum_a * sum_b / n) / sqrt(spread_a) / sqrt(spread_b)"
    return sums_df.select(
        string_at_index(names, "a").alias("feature_a"),
        string_at_index(names, "b").alias("feature_b"),
        F.expr(f"IF({both_vary}, greatest(-1, least(1, {r})), NULL) AS r"),
        F.expr("bigint(n) AS n_rows"),
    )


def strong_correlations(
    df: DataFrame, features: Sequence[str], threshold: float = 0.7
) -> DataFrame:
    """Return the feature pairs whose absolute correlation is above ``threshold`` and below 1."""
    abs_r = F.round(F.abs("r"), DECIMALS)
    return correlations(df, features).filter((abs_r > threshold) & (abs_r < 1))


def label_correlation(
    df: DataFrame, features: Sequence[str], label: str, n_top: int = 10
) -> DataFrame:
    """Return the top ``n_top`` features ranked by absolute correlation with the label."""
    y = f"IF(x IS NULL, NULL, double({sql.quoted(label)}))"
    r = f"try_divide(covar_pop(x, {y}), stddev_pop(x) * stddev_pop({y}))"
    labeled_df = df.filter(column(label).isNotNull())
    corr_df = _aggregate_per_feature(
        labeled_df, features, [label], f"IF(min(x) < max(x), abs({r}), NULL) AS abs_r"
    )
    order_by = [F.round("abs_r", DECIMALS).desc_nulls_last(), "feature"]
    return rank_top_n(corr_df.select("feature", "abs_r"), order_by, n_top)


def class_balance(
    df: DataFrame, label: str, class_names: Mapping[int, str]
) -> DataFrame:
    """Compute ``n_rows`` and ``share`` for each observed class, ignoring labels not in ``class_names``."""
    counts_df = df.agg(
        F.array(*(F.count_if(column(label) == value) for value in class_names)).alias(
            "counts"
        )
    )
    total = " + ".join(f"counts[{i}]" for i in range(len(class_names)))
    class_name = string_at_index(list(class_names.values()), "class_no").alias(
        "class_name"
    )
    return (
        counts_df.selectExpr(
            f"{total} AS total", "posexplode(counts) AS (class_no, n_rows)"
        )
        .filter("n_rows > 0")
        .select(class_name, "n_rows", F.expr("n_rows / total AS share"))
    )


class HistogramSpec(NamedTuple):
    """Equal-width bins over the values of a column that lie between two quantiles, inclusive."""

    column: str
    n_bins: int = 5
    lower_quantile: float = 0
    upper_quantile: float = 1


def histograms(df: DataFrame, specs: Mapping[str, HistogramSpec]) -> DataFrame:
    """Compute the named histograms, including empty bins. All histograms share the same table scans."""
    bin_configs = []
    for spec, (first, last) in zip(
        specs.values(), _compute_trimmed_bounds(df, list(specs.values()))
    ):
        low, high = (
            (first - 0.5, last + 0.5)
            if first is not None and first == last
            else (first, last)
        )
        bin_configs.append(
            {
                "first": first,
                "last": last,
                "low": low,
                "high": high,
                "n_bins": spec.n_bins,
            }
        )
    config_type = (
        "struct<first double, last double, low double, high double, n_bins int>"
    )
    config_cols = F.inline(
        F.array(
            array_literal(bin_configs, f"array<{config_type}>")[F.col("feature_no")]
        )
    )
    # The epsilon stops rounding error from moving a value on a bin edge into the previous bin.
    bin_no = f"int(least(floor(n_bins * (feature_value - low) / (high - low) + 5e-{DECIMALS + 1}) + 1, n_bins))"
    counts_df = (
        unpivot_features(df, [], [spec.column for spec in specs.values()])
        .select("feature_no", "feature_value", config_cols)
        .filter("feature_value >= first AND feature_value <= last")
        .groupBy("feature_no", F.expr(f"{bin_no} AS bin_no"))
        .count()
    )
    all_bins = [
        (i, name, j + 1)
        for i, (name, spec) in enumerate(specs.items())
        for j in range(spec.n_bins)
    ]
    return (
        create_small_dataframe(
            df.sparkSession, all_bins, "feature_no int, histogram string, bin_no int"
        )
        .select("*", config_cols)
        .filter("first IS NOT NULL")
        .join(counts_df, ["feature_no", "bin_no"], "left")
        .selectExpr(
            "histogram",
            "bin_no",
            "low + (high - low) * (bin_no - 1) / n_bins AS lower_edge",
            "IF(bin_no = n_bins, high, low + (high - low) * bin_no / n_bins) AS upper_edge",
            "coalesce(count, 0) AS n_rows",
        )
    )


def _compute_trimmed_bounds(
    df: DataFrame, specs: Sequence[HistogramSpec]
) -> list[tuple[float | None, float | None]]:
    """Return each spec's trimmed min and max: the values at the first and last rank within its quantile range."""
    selector = RankSelector(stack_numeric_columns(df, [spec.column for spec in specs]))
    ranks = {}
    for series, spec in enumerate(specs):
        first = math.ceil(
            quantile_position(spec.lower_quantile, selector.count(series))
        )
        last = math.floor(
            quantile_position(spec.upper_quantile, selector.count(series))
        )
        if selector.count(series):
            ranks[series] = (first, last)
    values = selector.at(
        (series, rank) for series, pair in ranks.items() for rank in pair
    )
    bounds = {
        series: (values[series, first], values[series, last])
        for series, (first, last) in ranks.items()
    }
    valid_bounds = {
        series: pair for series, pair in bounds.items() if pair[0] <= pair[1]
    }
    return [valid_bounds.get(series, (None, None)) for series in range(len(specs))]


def compute_feature_drift(
    train_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's null rate and mean in both datasets, and the mean shift in training standard deviations."""
    null_rate = "avg(int(x IS NULL))"
    train_stats_df = _aggregate_per_feature(
        train_df,
        features,
        [],
        f"{null_rate} AS train_missing_share",
        "avg(x) AS train_mean",
        f"{_SAMPLE_STD} AS train_std",
    )
    new_stats_df = _aggregate_per_feature(
        new_df, features, [], f"{null_rate} AS new_missing_share", "avg(x) AS new_mean"
    )
    return train_stats_df.join(new_stats_df, "feature").selectExpr(
        "feature",
        "train_missing_share",
        "new_missing_share",
        "train_mean",
        "new_mean",
        "train_std",
        "try_divide(new_mean - train_mean, train_std) AS mean_shift",
    )
