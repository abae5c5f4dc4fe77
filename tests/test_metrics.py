"""Tests for classification metrics and ROC and precision-recall curves."""

import numpy as np
import pytest

from tabrisk.operators import metrics
from tests.support import (
    NO_PARTITION_COALESCING,
    collect_column,
    roc_auc,
    collect_sorted_rows,
    session_settings,
)

SCORED_SCHEMA = "y long, score double"
TIED_AT_THE_THRESHOLD = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)]


@pytest.fixture(scope="module")
def noisy():
    rng = np.random.default_rng(9)
    labels = rng.binomial(1, 0.2, 5000)
    scores = np.where(
        rng.random(5000) < 1 / 3, 0.4, np.round(rng.normal(0.4 + 0.1 * labels, 0.15), 3)
    )
    return labels.tolist(), scores.tolist()


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        (TIED_AT_THE_THRESHOLD, (4, 0.75, 0.8, 2 / 3, 1, 0.875)),
        ([(0, 0.1), (0, 0.2)], (2, 1, 0, 0, 0, None)),
        ([], (0, 0, 0, 0, 0, None)),
    ],
)
def test_classification_metrics(table, records, expected):
    assert collect_sorted_rows(
        metrics.classification_metrics(table(SCORED_SCHEMA, records), "y")
    ) == [expected]


def test_auc_and_roc_curve_match_rank_based_auc_across_partitions(spark, table, noisy):
    scored_df = table(SCORED_SCHEMA, zip(*noisy))
    with session_settings(spark, NO_PARTITION_COALESCING):
        actual_auc = metrics.classification_metrics(scored_df, "y").collect()[0].roc_auc
        curve = metrics.roc_curve(scored_df, "y").orderBy("point_no").toPandas()
    assert actual_auc == pytest.approx(roc_auc(*noisy), abs=1e-12)
    assert curve.point_no.tolist() == list(range(len(curve)))
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(actual_auc, abs=1e-12)


def test_auc_estimate_is_accurate_regardless_of_score_spread(table, noisy):
    labels, scores = noisy
    records = [("spread", y, s) for y, s in zip(*noisy)] + [
        ("crowded", y, 0.5 + s * 1e-9) for y, s in zip(*noisy)
    ]
    scored_df = table(
        f"model string, {SCORED_SCHEMA}", [*records, ("one class", 1, 0.5)]
    )
    actual = collect_sorted_rows(
        metrics.estimate_roc_auc(
            scored_df, "y", ["absent", "crowded", "one class", "spread"]
        )
    )
    expected = (
        sum(labels),
        labels.count(0),
        pytest.approx(roc_auc(labels, scores), abs=0.002),
    )
    assert actual == [
        ("absent", 0, 0, None),
        ("crowded", *expected),
        ("one class", 1, 0, None),
        ("spread", *expected),
    ]


def test_confusion_matrix_includes_zero_count_cells(table):
    matrix = metrics.confusion_matrix(table(SCORED_SCHEMA, TIED_AT_THE_THRESHOLD), "y")
    assert collect_sorted_rows(matrix) == [(0, 0, 1), (0, 1, 1), (1, 0, 0), (1, 1, 2)]


def test_roc_curve_drops_collinear_midpoints(table):
    curve = metrics.roc_curve(
        table(SCORED_SCHEMA, [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (0, 0.5)]), "y"
    )
    assert collect_sorted_rows(curve.drop("fpr", "tpr")) == [
        (0, None, 0, 0),
        (1, 0.9, 0, 1),
        (2, 0.7, 0, 3),
        (3, 0.5, 2, 3),
    ]


def test_pr_curve_groups_tied_scores(table):
    curve = metrics.pr_curve(table(SCORED_SCHEMA, TIED_AT_THE_THRESHOLD), "y")
    assert collect_sorted_rows(curve) == [
        (0, None, 1, 0),
        (1, 0.9, 1, 0.5),
        (2, 0.5, 2 / 3, 1),
        (3, 0.1, 0.5, 1),
    ]


def test_curves_for_empty_input_contain_only_initial_point(table):
    assert collect_sorted_rows(metrics.roc_curve(table(SCORED_SCHEMA, []), "y")) == [
        (0, None, 0, 0, None, None)
    ]
    assert collect_sorted_rows(metrics.pr_curve(table(SCORED_SCHEMA, []), "y")) == [
        (0, None, 1, 0)
    ]


def test_leaderboard_breaks_ties_by_name_and_sorts_nulls_last(table):
    leaderboard = metrics.rank_models(
        table("model string, roc_auc double", [("a", None), ("c", 0.7), ("b", 0.7)]), 3
    )
    assert collect_column(leaderboard, "model", by="place") == ["b", "c", "a"]
    assert collect_column(leaderboard, "is_best", by="place") == [True, False, False]
    assert collect_column(leaderboard, "is_worst", by="place") == [False, False, True]
