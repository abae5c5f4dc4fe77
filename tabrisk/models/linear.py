"""Baseline models: a class-prior dummy classifier and L2-regularised logistic regression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import compress
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.draws import uniform
from tabrisk.functions.scalars import array_literal
from tabrisk.models.newton import DesignLayout, Problem, minimise
from tabrisk.models.training_set import FEATURES_COLUMN, ModelInputs, TrainingSet
from tabrisk.operators.frames import column
from tabrisk.operators.sampling import ClassSizes

MAX_PASSES = 100


@dataclass(frozen=True)
class PriorGuesser:
    """Dummy classifier that ignores all features and randomly scores 1 at the training positive rate, else 0."""

    prior: float
    key: str
    seed: int

    @classmethod
    def fit(cls, class_sizes: ClassSizes, key: str, seed: int) -> "PriorGuesser":
        """Estimate the prior from the class sizes after resampling."""
        return cls(class_sizes.positive_rate, key, seed)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``score`` column."""
        return df.withColumn(
            "score",
            (uniform(column(self.key), "guess", self.seed) < self.prior).cast("double"),
        )


@dataclass(frozen=True)
class LogisticModel:
    """L2-regularised logistic regression on unscaled features.

    The objective is half the sum of squared coefficients plus ``c`` times the weighted log loss. A sparse one-hot
    feature has one coefficient per category index in ``by_place``, and 0 in ``coefficients``.
    """

    inputs: ModelInputs
    intercept: float
    coefficients: Sequence[float]
    by_place: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, training: TrainingSet, c: float, **options: Any) -> "LogisticModel":
        """Fit one model. Accepts the same options as ``fit_each``."""
        return cls.fit_each([training], c, **options)[0]

    @classmethod
    def fit_each(
        cls,
        training_sets: Sequence[TrainingSet],
        c: float,
        class_weight: str | None = "balanced",
        max_passes: int = MAX_PASSES,
    ) -> list["LogisticModel"]:
        """Fit one model per training set, sharing passes over the data, and raise if any fails to converge.

        The same solver is used regardless of the number of features.
        """
        problems = [
            Problem(ts.examples(class_weight), ts.n_tasks, _build_design(ts.inputs))
            for ts in training_sets
        ]
        return [
            cls._of(ts.inputs, solution)
            for ts, solution in zip(training_sets, minimise(problems, c, max_passes))
        ]

    @classmethod
    def _of(cls, inputs: ModelInputs, solution: np.ndarray) -> "LogisticModel":
        is_sparse, centre, offsets = _build_design(inputs)
        dense, *sparse = np.split(solution, offsets[:-1])
        coefficients = np.zeros(len(is_sparse))
        coefficients[~is_sparse] = dense[:-1]
        sparse_coefs = {
            name: coefs.tolist()
            for name, coefs in zip(compress(inputs.names, is_sparse), sparse)
        }
        return cls(
            inputs,
            float(dense[-1] - centre @ dense[:-1]),
            coefficients.tolist(),
            sparse_coefs,
        )

    @property
    def terms(self) -> list[tuple[str, float]]:
        """The intercept and coefficients in original feature units. Sparse features are listed by category index."""
        terms = [("intercept", self.intercept)]
        for name, coefficient in zip(self.inputs.names, self.coefficients):
            category_terms = [
                (f"{name}[{index}]", value)
                for index, value in enumerate(self.by_place.get(name, ()))
            ]
            terms += category_terms or [(name, coefficient)]
        return terms

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the positive-class probability, to rows with assembled features."""
        values = self.inputs.values()
        coefficients = array_literal(self.coefficients, "array<double>")
        products = F.zip_with(
            values, coefficients, lambda value, coefficient: value * coefficient
        )
        log_odds = F.aggregate(
            products, F.lit(self.intercept), lambda acc, product: acc + product
        )
        for name, category_coefs in self.by_place.items():
            category_index = F.col(FEATURES_COLUMN)[
                list(self.inputs.fills).index(name)
            ].cast("int")
            log_odds += F.coalesce(
                F.get(array_literal(category_coefs, "array<double>"), category_index),
                F.lit(0.0),
            )
        return df.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _build_design(inputs: ModelInputs) -> DesignLayout:
    is_sparse = np.array([name in inputs.sparse_sizes for name in inputs.names])
    centre = np.array(
        [inputs.fills[name] for name in compress(inputs.names, ~is_sparse)]
    )
    sizes = [inputs.sparse_sizes[name] for name in compress(inputs.names, is_sparse)]
    return DesignLayout(is_sparse, centre, np.cumsum([len(centre) + 1, *sizes]))
