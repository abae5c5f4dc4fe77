"""Ordinal quality classifier using cumulative-link (proportional odds) regression on hashed text features.

A single weight vector scores each text, and ordered thresholds map scores to grades:
P(grade above the k-th) = sigmoid(score - threshold k). Use the tail probability to filter documents by a minimum
grade and the expected grade to rank them. Scoring is a single pass with no shuffle.
"""

import re
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabrisk.llm.columns import make_batched_udf, utf8_bytes, expand_struct
from tabrisk.operators.frames import column, nan_to_null
from tabrisk.operators.lookup import broadcast_if_small
from tabrisk.runtime import materialize, scratch_scope
from tabrisk.sources import files

# A token is a run of letters, digits and non-ASCII bytes, or a run of punctuation.
_TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+")
# Token prefixes of these lengths are counted as stems, so rare forms and compounds of a word share features.
_STEM_BYTES = (4, 6)
# Two repetition features are hashed like tokens, using names that no token can have.
_SHAPE_FEATURES = (b" doubled tokens", b" repeated pairs")
_THRESHOLD_PENALTY = 1e-6


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting an ordinal model.

    At most ``max_rows`` rated documents are sampled by a hash of ``seed`` and their id. For each pair of adjacent
    grades, the ``features_per_step`` most discriminative hash buckets are selected, and less relevant buckets get a
    stronger ``l2`` penalty. This bounds the size of the design matrix regardless of text length.
    """

    max_rows: int = 20_000
    n_buckets: int = 2**18
    features_per_step: int = 128
    l2: float = 2e-5
    max_steps: int = 100
    seed: int = 42


def hashed_features(text: bytes, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets and values: square roots of token and stem relative frequencies, plus two repetition ratios."""
    tokens = _TOKEN.findall(text.lower())
    counts, n_pairs = Counter(tokens), len(tokens) - 1
    counts.update(
        [
            token[:size] + b" "
            for size in _STEM_BYTES
            for token in tokens
            if len(token) >= size
        ]
    )
    values = np.zeros(len(counts) + len(_SHAPE_FEATURES))
    values[: len(counts)] = np.sqrt(
        np.fromiter(counts.values(), float, len(counts)) / len(tokens)
    )
    if n_pairs > 0:
        n_doubled = sum(map(bytes.__eq__, tokens, tokens[1:]))
        n_distinct = len(set(zip(tokens, tokens[1:])))
        values[len(counts) :] = n_doubled / n_pairs, 1 - n_distinct / n_pairs
    return (
        np.fromiter(map(zlib.crc32, (*counts, *_SHAPE_FEATURES)), np.int64, len(values))
        % n_buckets,
        values,
    )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, ascending ``thresholds`` between them, and ``weights`` for ``buckets``."""

    grades: list[float]
    thresholds: list[float]
    n_buckets: int
    buckets: list[int]
    weights: list[float]

    def score(
        self,
        docs: DataFrame,
        min_grade: float,
        min_probability: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Add ``expected_grade``, the ``tail_probability`` of ``min_grade`` or higher, and a ``kept`` flag to each row.

        Null text is scored as empty, and long texts are not truncated. Rows are scored independently, so duplicates
        get the same result and empty input gives empty output. ``min_probability`` is inclusive. A model with no
        grades returns null predictions and keeps every row. Existing columns with the same names are overwritten.
        """

        def make_predictor() -> Callable[[bytes], tuple]:
            weights = np.zeros(self.n_buckets)
            grades = np.array(self.grades)
            thresholds = np.array(self.thresholds)
            weights[self.buckets] = self.weights
            grade_increments = np.diff(grades, prepend=0)
            min_grade_idx = np.searchsorted(grades, min_grade)

            def predict(text: bytes) -> tuple[float, float]:
                buckets, values = hashed_features(text, self.n_buckets)
                tail_probs = [
                    1.0,
                    *_sigmoid(weights[buckets] @ values - thresholds),
                    0.0,
                ]
                return grade_increments @ tail_probs[:-1], tail_probs[min_grade_idx]

            return predict if self.grades else lambda _: (None, None)

        score_udf = make_batched_udf(
            docs.sparkSession,
            make_predictor,
            "expected_grade double, tail_probability double",
        )
        scored = expand_struct(docs, score_udf(utf8_bytes(text_column)))
        return scored.withColumn(
            "kept",
            F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OrdinalModel":
        """Read a saved model."""
        return cls(**files.read_json(spark, path))


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> OrdinalModel:
    """Fit a model to ``ratings``, which contains the id column and a numeric ``grade`` (higher is better).

    Ratings with a null id, a null grade or no matching document are ignored. Duplicate ids resolve to the lowest grade
    and the first text in byte order. With only one distinct grade the model always predicts it, and with none the
    model has no grades. Raises ``RuntimeError`` if the fit does not converge.
    """
    texts = docs.select(
        column(id_column).alias("id"), utf8_bytes(text_column).alias("text")
    )
    valid_ratings = nan_to_null(
        ratings.select(column(id_column).alias("id"), F.col("grade").cast("double"))
    ).dropna()
    with scratch_scope():
        sample = materialize(_sample_rated_documents(texts, valid_ratings, config))
        grade_counts = dict(sorted(sample.groupBy("grade").count().collect()))
        if len(grade_counts) < 2:
            return OrdinalModel(list(grade_counts), [], config.n_buckets, [], [])
        relevance = _score_buckets(sample, grade_counts, config)
        buckets = np.flatnonzero(relevance)
        matrix, grades = _design_matrix(sample, buckets, config.n_buckets)
    penalties = config.l2 / relevance[buckets] ** 2
    thresholds, weights = _maximise_likelihood(
        matrix, np.searchsorted(list(grade_counts), grades), penalties, config.max_steps
    )
    return OrdinalModel(
        list(grade_counts),
        thresholds.tolist(),
        config.n_buckets,
        buckets.tolist(),
        weights.tolist(),
    )


def _sample_rated_documents(
    texts: DataFrame, ratings: DataFrame, config: TrainingConfig
) -> DataFrame:
    min_grades = ratings.groupBy("id").agg(F.min("grade").alias("grade"))
    sampled_ratings = min_grades.orderBy(
        F.xxhash64(F.lit(config.seed), "id"), "id"
    ).limit(config.max_rows)
    rated_docs = texts.join(broadcast_if_small(sampled_ratings, config.max_rows), "id")
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("text"))
    return (
        rated_docs.withColumn("place", row_number)
        .filter("place = 1")
        .select("id", "grade", "text")
    )


def _score_buckets(
    sample: DataFrame, grade_counts: dict[float, int], config: TrainingConfig
) -> np.ndarray:
    """Score buckets by explained variance ratio between adjacent grades, relative to each grade pair's best bucket."""

    def featurise(text: bytes) -> tuple:
        return hashed_features(text, config.n_buckets)

    features_udf = make_batched_udf(
        sample.sparkSession,
        lambda: featurise,
        "bucket array<bigint>, value array<double>",
    )
    features = expand_struct(sample, features_udf("text")).select(
        "grade", F.inline(F.arrays_zip("bucket", "value"))
    )
    moments = (
        features.groupBy("grade", "bucket")
        .agg(F.sum("value"), F.sum(F.col("value") ** 2))
        .toArrow()
    )
    grades, buckets, *totals = (values.to_numpy() for values in moments.columns)
    sums, sum_squares = dense_moments = np.zeros(
        (2, len(grade_counts), config.n_buckets)
    )
    dense_moments[:, np.searchsorted(list(grade_counts), grades), buckets] = totals

    counts = np.array(list(grade_counts.values()))[:, None]
    relevance = np.zeros(config.n_buckets)
    for pair in (slice(lower, lower + 2) for lower in range(len(grade_counts) - 1)):
        mean_correction = sums[pair].sum(axis=0) ** 2 / counts[pair].sum()
        ss_between = (sums[pair] ** 2 / counts[pair]).sum(axis=0) - mean_correction
        # Round so that floating-point summation order across tasks does not affect tie-breaking.
        explained = np.round(
            ss_between / (sum_squares[pair].sum(axis=0) - mean_correction + 1e-9), 6
        ).clip(0, 1)
        top_buckets = np.argsort(-explained, kind="stable")[: config.features_per_step]
        relevance[top_buckets] = np.maximum(
            relevance[top_buckets], explained[top_buckets] / (explained.max() or 1)
        )
    return relevance


def _design_matrix(
    sample: DataFrame, buckets: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    def make_vectoriser() -> Callable[[bytes], np.ndarray]:
        bucket_to_column = np.full(n_buckets, len(buckets))
        bucket_to_column[buckets] = np.arange(len(buckets))

        def vectorise(text: bytes) -> np.ndarray:
            text_buckets, values = hashed_features(text, n_buckets)
            return np.bincount(
                bucket_to_column[text_buckets], values, len(buckets) + 1
            )[:-1].astype(np.float32)

        return vectorise

    vectorise_udf = make_batched_udf(
        sample.sparkSession, make_vectoriser, "array<float>"
    )
    table = (
        sample.select("id", "grade", vectorise_udf("text").alias("row"))
        .toArrow()
        .sort_by("id")
    )
    matrix = (
        table["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, len(buckets))
    )
    return matrix.astype(float), table["grade"].to_numpy()


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(value / 2)


def _maximise_likelihood(
    matrix: np.ndarray, levels: np.ndarray, penalties: np.ndarray, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalised maximum likelihood, using Newton steps that keep thresholds ordered."""
    n_thresholds = levels.max()
    one_hot = np.eye(n_thresholds + 1)[levels]
    upper_mask = one_hot[:, :-1]
    lower_mask = one_hot[:, 1:]
    ridge = np.concatenate([np.full(n_thresholds, _THRESHOLD_PENALTY), penalties])

    def compute_margins(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        thresholds = np.array([-np.inf, *params[:n_thresholds], np.inf])
        scores = matrix @ params[n_thresholds:]
        return thresholds[levels + 1] - scores, thresholds[levels] - scores

    def compute_loss(params: np.ndarray) -> float:
        if (np.diff(params[:n_thresholds]) <= 0).any():
            return np.inf
        upper, lower = compute_margins(params)
        neg_log_likelihood = (
            np.logaddexp(0, -upper)
            + np.logaddexp(0, lower)
            - np.log(-np.expm1(lower - upper))
        )
        return neg_log_likelihood.sum() + ridge @ params**2 / 2

    params = np.concatenate([np.arange(n_thresholds), np.zeros(len(penalties))])
    for _ in range(max_steps):
        upper, lower = compute_margins(params)
        p_above = _sigmoid(-upper)
        p_below = _sigmoid(lower)
        gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        threshold_gradient = (p_below + gap_term) @ lower_mask - (
            p_above + gap_term
        ) @ upper_mask
        gradient = (
            np.concatenate([threshold_gradient, (p_above - p_below) @ matrix])
            + ridge * params
        )
        upper_hess = p_above * (1 - p_above)
        lower_hess = p_below * (1 - p_below)
        gap_jacobian = upper_mask - lower_mask
        curvature = upper_mask.T * upper_hess + lower_mask.T * lower_hess
        thresholds_block = (
            np.diag(curvature.sum(axis=1))
            + (gap_jacobian.T * gap_term * (1 + gap_term)) @ gap_jacobian
        )
        cross_block = -curvature @ matrix
        weights_block = (matrix.T * (upper_hess + lower_hess)) @ matrix
        hessian = np.block(
            [[thresholds_block, cross_block], [cross_block.T, weights_block]]
        ) + np.diag(ridge)
        step = -np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(params)
        if -gradient @ step < 1e-9 * max(current_loss, 1):
            return params[:n_thresholds], params[n_thresholds:]
        while compute_loss(params + step) > current_loss + 1e-4 * gradient @ step:
            step /= 2
        params = params + step
    raise RuntimeError(f"The ordinal model did not converge in {max_steps} steps")
