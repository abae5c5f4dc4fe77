"""Hyperparameter tuning: cross-validate grid candidates, then refit the best on the full training set."""

import json
import logging
import math
import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabrisk.models.learners import (
    APPROXIMATED_PARAMETERS,
    applied_parameters,
    not_honoured,
)
from tabrisk.models.preparation import PreparedTable
from tabrisk.models.risk_model import RiskModel
from tabrisk.models.settings import SearchSpace, Settings
from tabrisk.models.training_set import TrainingSet
from tabrisk.models.validation import Trial, cross_validate, summarize_folds
from tabrisk.operators.frames import create_small_dataframe
from tabrisk.runtime import run_concurrently, map_concurrently

log = logging.getLogger(__name__)


def sample_candidates(
    kind: str, search: SearchSpace, fixed_params: Mapping[str, Any], seed: int
) -> list[dict[str, Any]]:
    """Return the distinct effective parameter sets to evaluate, without materializing the full grid."""
    if (search.n_candidates is not None and search.n_candidates < 1) or not all(
        search.grid.values()
    ):
        raise ValueError(f"The search of the {kind} model has no candidates")
    axes = {
        name: values
        for name, values in search.grid.items()
        if name not in not_honoured(kind, search.grid)
    }
    points = (
        product(*axes.values())
        if search.n_candidates is None
        else _sample_grid_points(list(axes.values()), seed)
    )
    candidates: list[dict[str, Any]] = []
    for point in points:
        effective_params = applied_parameters(
            kind, {**fixed_params, **dict(zip(axes, point))}
        )
        if effective_params not in candidates:
            candidates.append(effective_params)
        if len(candidates) == search.n_candidates:
            break
    return candidates


def _sample_grid_points(
    axes: Sequence[Sequence[Any]], seed: int
) -> Iterator[list[Any]]:
    """Sample grid points uniformly with replacement until every point has been yielded."""
    rng, seen = random.Random(seed), set()
    while len(seen) < math.prod(map(len, axes)):
        indices = tuple(rng.randrange(len(axis)) for axis in axes)
        seen.add(indices)
        yield [axis[index] for axis, index in zip(axes, indices)]


@dataclass(frozen=True)
class SearchResult:
    """Results of a hyperparameter search.

    Attributes:
        folds: The five metrics per ``candidate_no`` and ``fold``.
        candidates: One row per candidate with its ``params`` as JSON, each metric's mean and standard
            deviation, and ``is_best``.
        best: The best candidate's row.
        description: One row with the candidate count, the grid, and the parameters that were ignored
            or approximated.
    """

    folds: DataFrame
    candidates: DataFrame
    best: Row
    description: DataFrame

    @property
    def reports(self) -> dict[str, DataFrame]:
        """The report tables to save, keyed by name."""
        return {
            "fold_metrics": self.folds,
            "candidates": self.candidates,
            "search": self.description,
        }


@dataclass(frozen=True)
class TunedModel:
    """A model fitted on the full training set, with its search result if it was tuned."""

    model: RiskModel
    search: SearchResult | None


def tune(
    train_df: DataFrame, kinds: Sequence[str], settings: Settings
) -> dict[str, TunedModel]:
    """Tune each kind of model on the same folds, then refit its best candidate on all of ``train_df``."""
    spark = train_df.sparkSession
    fixed_params = {kind: settings.parameters.get(kind, {}) for kind in kinds}
    default_params = {
        kind: applied_parameters(kind, fixed_params[kind]) for kind in kinds
    }
    candidates = {
        kind: sample_candidates(
            kind, settings.searches[kind], fixed_params[kind], settings.seed
        )
        for kind in kinds
        if kind in settings.searches
    }
    trials = {
        _trial_name(kind, candidate_no): Trial(kind, settings, params)
        for kind in candidates
        for candidate_no, params in enumerate(candidates[kind], 1)
    }

    def prepare_refit() -> tuple[PreparedTable, TrainingSet]:
        full_table = PreparedTable.fit(train_df, settings)
        return full_table, full_table.training_set()

    fold_results_df, (prepared, training) = run_concurrently(
        spark,
        lambda: cross_validate(train_df, trials, settings) if trials else None,
        prepare_refit,
    )

    def refit(kind: str) -> TunedModel:
        search = (
            _build_search_result(kind, candidates[kind], fold_results_df, settings)
            if kind in candidates
            else None
        )
        params = (
            candidates[kind][search.best.candidate_no - 1]
            if search
            else default_params[kind]
        )
        log.info("Fitting the %s model with %s", kind, params)
        return TunedModel(
            RiskModel.fit_prepared(prepared, training, kind, params), search
        )

    return map_concurrently(spark, kinds, refit)


def _trial_name(kind: str, candidate_no: int) -> str:
    return f"{kind} {candidate_no}"


def _build_search_result(
    kind: str,
    candidates: Sequence[Mapping[str, Any]],
    fold_results_df: DataFrame,
    settings: Settings,
) -> SearchResult:
    spark = fold_results_df.sparkSession
    search = settings.searches[kind]
    records = [
        (_trial_name(kind, number), number, json.dumps(params))
        for number, params in enumerate(candidates, 1)
    ]
    trials_df = create_small_dataframe(
        spark, records, "trial string, candidate_no int, params string"
    )
    folds_df = fold_results_df.join(trials_df, "trial").drop("trial")
    summary_df = summarize_folds(folds_df, "candidate_no", "params")
    best = summary_df.orderBy(
        F.desc_nulls_last(f"{settings.primary_metric}_mean"), "candidate_no"
    ).first()
    if ignored := not_honoured(kind, search.grid):
        log.warning("The %s search does not honour: %s", kind, ", ".join(ignored))
    approximated = [
        name for name in search.grid if name in APPROXIMATED_PARAMETERS.get(kind, ())
    ]
    description_df = create_small_dataframe(
        spark,
        [
            (
                len(candidates),
                json.dumps(search.grid),
                ignored,
                approximated,
                best.params,
            )
        ],
        "n_candidates int, grid string, not_honoured array<string>, approximated array<string>, best_params string",
    )
    candidates_df = summary_df.withColumn(
        "is_best", F.col("candidate_no") == best.candidate_no
    )
    return SearchResult(folds_df, candidates_df, best, description_df)
