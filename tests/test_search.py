"""Tests for settings overrides, hyperparameter candidate sampling and cross-validation."""

import json
import re
import threading

import pytest

from tabrisk.credit.recipe import QUICK_SETTINGS, SEARCHES, DEFAULT_SETTINGS
from tabrisk.models import trees
from tabrisk.models.learners import not_honoured
from tabrisk.models.search import sample_candidates, tune
from tabrisk.models.settings import SearchSpace
from tests.planted import SYNTHETIC_SETTINGS, generate_synthetic_rows
from tests.support import roc_auc


def test_settings_update_changes_only_specified_fields():
    searches = {"forest": None, "boosted": {"n_candidates": 3}}
    updated = DEFAULT_SETTINGS.updated(
        {"seed": 1, "resampling": {"ratio": 0.5}, "searches": searches}
    )
    assert (updated.seed, updated.resampling.method, updated.resampling.ratio) == (
        1,
        "under",
        0.5,
    )
    assert updated.searches == {
        "logistic": SEARCHES["logistic"],
        "boosted": SearchSpace(SEARCHES["boosted"].grid, 3),
    }
    assert updated.cleaning == DEFAULT_SETTINGS.cleaning


@pytest.mark.parametrize(
    "changes",
    [
        {"sead": 1},
        {"primary_metric": "auc"},
        {"resampling": {"method": "up"}},
        {"resampling": {"ratio": 0}},
    ],
)
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(ValueError):
        DEFAULT_SETTINGS.updated(changes)


@pytest.mark.parametrize(
    ("kind", "count"), [("logistic", 2), ("forest", 35), ("boosted", 100)]
)
def test_default_candidates_are_distinct_and_deterministic(kind, count):
    candidates = sample_candidates(kind, DEFAULT_SETTINGS.searches[kind], {}, seed=42)
    assert len({json.dumps(candidate) for candidate in candidates}) == count
    assert (
        sample_candidates(kind, DEFAULT_SETTINGS.searches[kind], {}, seed=42)
        == candidates
    )


def test_small_grid_yields_each_distinct_candidate_once():
    search = SearchSpace(
        {"max_depth": [2, 3], "max_leaves": [4, 8], "l1": [1, 5]}, n_candidates=10
    )
    assert sorted(
        candidate["max_depth"]
        for candidate in sample_candidates("boosted", search, {}, seed=0)
    ) == [2, 3]
    assert not_honoured("boosted", search.grid) == ["max_leaves", "l1"]


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_candidates_come_from_full_grid_and_full_search_covers_all_values(kind):
    grid = SEARCHES[kind].grid
    assert {**QUICK_SETTINGS.searches[kind].grid, "n_trees": grid["n_trees"]} == grid
    quick, full = (
        sample_candidates(kind, s.searches[kind], s.parameters.get(kind, {}), 42)
        for s in (QUICK_SETTINGS, DEFAULT_SETTINGS)
    )
    for name in grid.keys() & {
        "max_depth",
        "learning_rate",
        "min_leaf_rows",
        "feature_share",
        "features_per_split",
    }:
        assert (
            {candidate[name] for candidate in quick}
            <= {candidate[name] for candidate in full}
            == set(grid[name])
        )


def test_tuning_refits_the_best_candidate(spark):
    settings = SYNTHETIC_SETTINGS.updated(
        {"searches": {"forest": {"grid": {"max_depth": [0, 3]}}}}
    )
    tuned = tune(
        generate_synthetic_rows(spark, 900, seed=4), ["dummy", "forest"], settings
    )
    assert tuned["dummy"].search is None
    assert tuned["forest"].model.parameters["max_depth"] == 3
    search = tuned["forest"].search
    fold_aucs = search.folds.toPandas().groupby("candidate_no").roc_auc
    summary = search.candidates.orderBy("candidate_no").toPandas()
    assert summary.is_best.tolist() == [False, True]
    assert summary.roc_auc_mean.tolist() == pytest.approx(fold_aucs.mean().tolist())
    assert summary.roc_auc_std.tolist() == pytest.approx(fold_aucs.std(ddof=0).tolist())
