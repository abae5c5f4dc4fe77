"""Exact and approximate quantiles for arbitrarily large columns.

Spark's exact ``percentile`` holds every distinct value in one task. This module uses iterative histogram
refinement instead: each pass counts values per bucket, and the next subdivides only the bucket containing the
target rank. Rows are never sorted or shuffled, only bucket counts, whose number is independent of the data
size. Duplicate values add no cost. A hundred thousand rows take two passes and a trillion about five.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.scalars import array_literal
from tabrisk.operators.batches import stack_numeric_columns, unstack
from tabrisk.operators.frames import create_small_dataframe

FAN_OUT = 4096

# The value range is unknown on the first pass, so use log-scale buckets that are each about 3% wide.
_LOG_BUCKET = "signum(value) * (rint(32 * ln(abs(double(value)))) + 32768)"

Share = float | Fraction


class _Bucket(NamedTuple):
    """A bucket of ``n_rows`` values of a series in [``low``, ``high``], with ranks starting at ``first_rank``."""

    series: int
    low: float
    high: float
    first_rank: int
    n_rows: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket bounds determine it, otherwise ``None``."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.n_rows - 1 else None


class _Histogram(NamedTuple):
    """The min, max and cumulative row count of each bucket, in ascending order."""

    lows: np.ndarray
    highs: np.ndarray
    ends: np.ndarray

    def bucket_of(self, series: int, rank: int, first_rank: int = 0) -> _Bucket:
        """Return the bucket containing ``rank``. ``first_rank`` is the rank of the histogram's smallest value."""
        idx = int(np.searchsorted(self.ends, rank - first_rank, side="right"))
        offset = int(self.ends[idx - 1]) if idx else 0
        n_rows = int(self.ends[idx]) - offset
        return _Bucket(
            series,
            self.lows[idx].item(),
            self.highs[idx].item(),
            first_rank + offset,
            n_rows,
        )


class RankSelector:
    """Finds values by rank in several series at once.

    ``values`` has a small non-negative integer ``series`` and a double or bigint ``value``. It is read once
    per pass, so it should be cheap to scan.
    """

    def __init__(self, values: DataFrame):
        self._values = values.where("value IS NOT NULL")
        self._coarse = _collect_histograms(
            self._values.selectExpr(
                "series AS part", f"{_LOG_BUCKET} AS bucket", "value"
            )
        )

    def count(self, series: int) -> int:
        """Return the number of non-null values in a series."""
        return int(self._coarse[series].ends[-1]) if series in self._coarse else 0

    def at(self, ranks: Iterable[tuple[int, int]]) -> dict[tuple[int, int], float]:
        """Return the value at each (series, rank). Ranks are zero-based, in ascending order of value."""
        buckets = {
            (series, rank): self._coarse[series].bucket_of(series, rank)
            for series, rank in ranks
        }
        while unresolved := {
            target: bucket
            for target, bucket in buckets.items()
            if bucket.value_at(target[1]) is None
        }:
            histograms = self._look_inside(sorted(set(unresolved.values())))
            for (series, rank), bucket in unresolved.items():
                buckets[series, rank] = histograms[bucket].bucket_of(
                    series, rank, bucket.first_rank
                )
        return {
            (series, rank): bucket.value_at(rank)
            for (series, rank), bucket in buckets.items()
        }

    def _look_inside(self, buckets: Sequence[_Bucket]) -> dict[_Bucket, _Histogram]:
        buckets_by_series: list[list[dict]] = [[] for _ in range(max(self._coarse) + 1)]
        for i, bucket in enumerate(buckets):
            buckets_by_series[bucket.series].append({"part": i, **bucket._asdict()})
        dtype = self._values.schema["value"].dataType.simpleString()
        bounds = array_literal(
            buckets_by_series,
            f"array<array<struct<part int, low {dtype}, high {dtype}, n_rows bigint>>>",
        )
        sub_bucket_expr = f"IF(n_rows <= {FAN_OUT}, value, floor((value - low) / (high - low) * {FAN_OUT}))"
        histograms = _collect_histograms(
            self._values.select("value", F.inline(bounds[F.col("series")]))
            .where("value >= low AND value <= high")
            .selectExpr("part", f"{sub_bucket_expr} AS bucket", "value")
        )
        return {bucket: histograms[i] for i, bucket in enumerate(buckets)}


def _collect_histograms(bucketed_df: DataFrame) -> dict[int, _Histogram]:
    counts_df = bucketed_df.groupBy("part", "bucket").agg(
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("count(*) AS n_rows"),
    )
    return {
        int(part): _Histogram(
            group["low"].to_numpy(),
            group["high"].to_numpy(),
            group["n_rows"].to_numpy().cumsum(),
        )
        for part, group in counts_df.toArrow()
        .to_pandas()
        .sort_values("low")
        .groupby("part")
    }


def as_fraction(value: Share) -> Fraction:
    """Convert a value to a fraction via its string form, so that 0.2 of 15 rows is exactly 3."""
    return Fraction(str(value))


def quantile_position(probability: Share, n_values: int) -> Fraction:
    """Return the zero-based fractional index of a quantile among ``n_values`` sorted values."""
    if not 0 <= probability <= 1:
        raise ValueError(f"A quantile must lie from 0 to 1, not {float(probability)}")
    return as_fraction(probability) * (n_values - 1)


def batch_quantiles(
    df: DataFrame, probabilities: Mapping[str, Sequence[Share]], n_batches: int
) -> dict[str, list[list[float | None]]]:
    """Compute linearly interpolated quantiles of non-null values per column and batch, or ``None`` if there are none."""
    if not probabilities:
        return {}
    selector = RankSelector(stack_numeric_columns(df, list(probabilities), n_batches))
    probs_by_series = [
        probs for probs in probabilities.values() for _ in range(n_batches)
    ]
    positions = {
        series: [
            quantile_position(probability, selector.count(series))
            for probability in probs
        ]
        for series, probs in enumerate(probs_by_series)
    }
    values = selector.at(
        (series, round_fn(position))
        for series in filter(selector.count, positions)
        for position in positions[series]
        for round_fn in (math.floor, math.ceil)
    )

    def interpolate(series: int, position: Fraction) -> float | None:
        lower = values.get((series, math.floor(position)))
        upper = values.get((series, math.ceil(position)))
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )

    quantiles = {
        series: [interpolate(series, position) for position in targets]
        for series, targets in positions.items()
    }
    return unstack(quantiles, list(probabilities), n_batches)


def exact_quantiles(
    df: DataFrame, probabilities: Mapping[str, Sequence[Share]]
) -> dict[str, list[float | None]]:
    """Compute the requested exact quantiles of each column over the whole table."""
    return {
        name: quantiles
        for name, (quantiles,) in batch_quantiles(df, probabilities, 1).items()
    }


def exact_quantile(df: DataFrame, name: str, probability: Share) -> float | None:
    """Compute a single exact quantile of a column."""
    return exact_quantiles(df, {name: [probability]})[name][0]


def estimate_quantiles(
    df: DataFrame,
    names: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Approximate quantiles in one pass using mergeable sketches, with relative rank error at most ``rank_error``.

    Returns one row per column, even if it has no values: ``feature``, ``n_values`` and the ``estimates`` array.
    """
    estimates = F.percentile_approx(
        "value", [float(p) for p in probabilities], math.ceil(2 / rank_error)
    )
    grouped = stack_numeric_columns(df, names).groupBy("series")
    estimates_df = grouped.agg(
        F.count("value").alias("n_values"), estimates.alias("estimates")
    )
    features_df = create_small_dataframe(
        df.sparkSession, enumerate(names), "series int, feature string"
    )
    return (
        features_df.join(estimates_df, "series", "left")
        .drop("series")
        .fillna({"n_values": 0})
    )
