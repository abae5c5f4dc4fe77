"""Random splits, folds and samples with exact sizes.

Hashing the keys gives a reproducible random order. Ranking the rows would require a global sort, so the hash
values at the boundary ranks are looked up first and each row is then assigned by a map-side comparison.
Keys must be unique within a batch, labels must be 0 or 1, and the input should be cheap to scan several times.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.draws import DEFAULT_SEED, random_sort_key
from tabrisk.functions.scalars import array_literal
from tabrisk.operators.batches import batch_number_sql
from tabrisk.operators.frames import column
from tabrisk.operators.ordering import take_top_n
from tabrisk.operators.quantiles import RankSelector, as_fraction

CLASSES = (0, 1)
TRAIN, VALIDATION = "train", "validation"


class ClassSizes(NamedTuple):
    """Row counts for the negative (0) and positive (1) classes."""

    n_negative: int
    n_positive: int

    @classmethod
    def of(cls, df: DataFrame, label: str) -> "ClassSizes":
        """Count the rows in each class."""
        return cls(
            *df.agg(
                *(F.count_if(column(label) == value) for value in CLASSES)
            ).collect()[0]
        )

    @classmethod
    def together(cls, subset_sizes: Iterable["ClassSizes"]) -> "ClassSizes":
        """Sum the class sizes of disjoint subsets."""
        return cls(*map(sum, zip(*subset_sizes)))

    @property
    def total(self) -> int:
        """The total row count across both classes."""
        return self.n_negative + self.n_positive

    @property
    def positive_rate(self) -> float | None:
        """The fraction of rows with label 1, or ``None`` if there are no rows."""
        return self.n_positive / self.total if self.total else None

    def require_both(self) -> None:
        """Raise ``ValueError`` if either class is empty."""
        if not (self.n_negative and self.n_positive):
            raise ValueError(
                f"Both classes are needed, but got {self.n_positive} positive of {self.total} rows"
            )

    def balanced_weight(self, label: str) -> Column:
        """Return balanced sample weights, so that each class's weights sum to half the total row count."""
        self.require_both()
        half = self.total / 2
        return F.when(column(label) == 1, half / self.n_positive).otherwise(
            half / self.n_negative
        )


class _ShuffledClasses:
    """A reproducible random ordering of rows within each (batch, class) stratum."""

    def __init__(
        self,
        df: DataFrame,
        key: str,
        label: str,
        purpose: str,
        seed: int,
        n_batches: int = 1,
    ):
        self._draw = random_sort_key(column(key), purpose, seed)
        self._series = 2 * F.expr(batch_number_sql(n_batches)) + column(label).cast(
            "int"
        )
        is_valid = column(label).isin(*CLASSES) & column(key).isNotNull()
        series = F.when(is_valid, self._series).otherwise(2 * n_batches)
        self._ranked = RankSelector(
            df.select(series.alias("series"), self._draw.alias("value"))
        )
        count = self._ranked.count
        if n_invalid := count(2 * n_batches):
            raise ValueError(
                f"{n_invalid} row(s) have no {key}, or a {label} that is neither 0 nor 1"
            )
        self.sizes = [
            ClassSizes(count(2 * batch), count(2 * batch + 1))
            for batch in range(n_batches)
        ]

    def deal(self, split_sizes: Sequence[Sequence[ClassSizes]]) -> Column:
        """Return each row's split index. Each batch fills ``split_sizes`` in order; remaining rows form an extra split."""
        ends = [
            list(accumulate(stratum_sizes))
            for batch_sizes in split_sizes
            for stratum_sizes in zip(*batch_sizes)
        ]
        ranks = [
            [(i, end) for end in ends[i] if end < self._ranked.count(i)]
            for i in range(len(ends))
        ]
        hashes = self._ranked.at(rank for series in ranks for rank in series)
        boundaries = array_literal(
            [[hashes[rank] for rank in series] for series in ranks],
            "array<array<bigint>>",
        )[self._series]
        boundary_flags = (
            F.when(self._draw >= F.get(boundaries, i), 1).otherwise(0)
            for i in range(max(map(len, ranks)))
        )
        return sum(boundary_flags, F.lit(0))


def build_split_column(
    df: DataFrame,
    key: str,
    label: str,
    validation_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Build an expression that assigns each row to 'train' or 'validation' from its key and label.

    The validation size is rounded up and allocated between the classes by the largest remainder method.
    """
    if not 0 <= validation_fraction <= 1:
        raise ValueError(
            f"The validation share must lie from 0 to 1, not {validation_fraction}"
        )
    strata = _ShuffledClasses(df, key, label, "split", seed)
    (sizes,) = strata.sizes
    n_validation = math.ceil(as_fraction(validation_fraction) * sizes.total)
    quotas, remainders = map(
        list, zip(*(divmod(n_validation * size, sizes.total or 1) for size in sizes))
    )
    quotas[remainders.index(max(remainders))] += n_validation - sum(quotas)
    return F.when(strata.deal([[ClassSizes(*quotas)]]) == 0, VALIDATION).otherwise(
        TRAIN
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    validation_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column of 'train' or 'validation', stratified by label."""
    return df.withColumn(
        "split", build_split_column(df, key, label, validation_fraction, seed)
    )


@dataclass(frozen=True)
class Folds:
    """A fold index expression based on key, label and batch, with the class sizes in ``sizes[batch][fold]``."""

    number: Column
    sizes: Sequence[Sequence[ClassSizes]]

    @property
    def n_batches(self) -> int:
        """The number of batches with fold assignments."""
        return len(self.sizes)


def assign_folds(
    df: DataFrame,
    key: str,
    label: str,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
    n_batches: int = 1,
    purpose: str = "folds",
) -> Folds:
    """Assign stratified folds whose sizes differ by at most one, both per class and in total."""
    if n_folds < 2:
        raise ValueError(f"At least two folds are needed, not {n_folds}")
    strata = _ShuffledClasses(df, key, label, purpose, seed, n_batches)
    sizes = [_compute_fold_sizes(batch_sizes, n_folds) for batch_sizes in strata.sizes]
    return Folds(strata.deal(sizes), sizes)


def _compute_fold_sizes(sizes: ClassSizes, n_folds: int) -> list[ClassSizes]:
    """Compute each fold's class sizes under round-robin assignment of negatives followed by positives."""
    negatives, totals = (
        [len(range(fold, n, n_folds)) for fold in range(n_folds)]
        for n in accumulate(sizes)
    )
    return [
        ClassSizes(n_negative, total - n_negative)
        for n_negative, total in zip(negatives, totals)
    ]


def stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column, stratified by label."""
    return df.withColumn("fold", assign_folds(df, key, label, n_folds, seed).number)


def build_undersample_mask(
    df: DataFrame,
    key: str,
    label: str,
    ratio: float,
    seed: int = DEFAULT_SEED,
    n_batches: int = 1,
) -> tuple[Column, list[ClassSizes]]:
    """Return a row mask for the target positive-to-negative ``ratio``, and each batch's sampled class sizes."""
    strata = _ShuffledClasses(df, key, label, "undersampling", seed, n_batches)
    sampled_sizes = [undersampled_sizes(sizes, ratio) for sizes in strata.sizes]
    return strata.deal([[sizes] for sizes in sampled_sizes]) == 0, sampled_sizes


def undersampled_sizes(sizes: ClassSizes, ratio: float) -> ClassSizes:
    """Return the class sizes after undersampling negatives to ``ratio``. Raises if either class has too few rows."""
    if sizes.n_positive == 0:
        raise ValueError("Cannot undersample: no row has label 1")
    quota = math.floor(sizes.n_positive / as_fraction(ratio))
    if quota > sizes.n_negative:
        raise ValueError(
            f"Cannot undersample to {ratio}: that takes {quota} rows with label 0, not {sizes.n_negative}"
        )
    return ClassSizes(quota, sizes.n_positive)


def undersample(
    df: DataFrame, key: str, label: str, ratio: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``kept``, true for all positives and a random sample of negatives, and ``class_weight`` for those rows."""
    mask, (sizes,) = build_undersample_mask(df, key, label, ratio, seed)
    return df.withColumns({"kept": mask, "class_weight": sizes.balanced_weight(label)})


def sample_rows(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer. Intended for small samples."""
    return take_top_n(
        df, [random_sort_key(column(key), "sample", seed), column(key)], size
    )
