"""Tests for data profiling reports, using pandas as the reference."""

import numpy as np
import pandas as pd
import pytest

from tabrisk.operators import profiling
from tabrisk.operators.frames import nan_to_null
from tabrisk.operators.profiling import HistogramSpec
from tests.support import collect_sorted_rows

FEATURES = ["a", "constant", "doubled", "empty", "noisy", "offset"]


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(10)
    a = rng.normal(size=400)
    columns = {
        "a": a,
        "constant": 0.1,
        "doubled": 2 * a,
        "empty": np.nan,
        "y": (a > 0.5).astype(float),
    }
    columns["noisy"] = np.where(
        rng.random(400) < 0.3, np.nan, 0.5 * rng.normal(size=400) - a
    )
    columns["offset"] = np.where(
        np.isnan(columns["noisy"]) & (a > 0), np.nan, 1e6 + rng.normal(size=400)
    )
    return pd.DataFrame(columns)


@pytest.fixture(scope="module")
def rows(table, frame):
    return nan_to_null(
        table(
            ", ".join(f"{name} double" for name in frame), frame.itertuples(index=False)
        )
    )


def test_describe_matches_pandas(rows, frame):
    summary_pdf = (
        profiling.describe(rows, FEATURES).toPandas().set_index("feature").loc[FEATURES]
    )
    np.testing.assert_allclose(
        summary_pdf.to_numpy(float), frame[FEATURES].describe().T.to_numpy(), atol=1e-12
    )


def test_correlations_use_pairwise_complete_rows(rows, frame):
    actual = profiling.correlations(rows, FEATURES).collect()
    expected = frame.corr()
    assert len(actual) == 15
    for a, b, r, n_rows in actual:
        assert n_rows == len(frame[[a, b]].dropna())
        assert r == (
            None
            if {a, b} & {"constant", "empty"}
            else pytest.approx(expected.at[a, b], abs=1e-9)
        )


def test_strong_correlations_excludes_perfect_and_weak_pairs(rows):
    strong_pairs_df = profiling.strong_correlations(rows, FEATURES).select(
        "feature_a", "feature_b"
    )
    assert collect_sorted_rows(strong_pairs_df) == [
        ("a", "noisy"),
        ("doubled", "noisy"),
    ]


def test_label_correlation_breaks_ties_by_name_and_sorts_nulls_last(rows, frame):
    actual = (
        profiling.label_correlation(rows, FEATURES, "y", n_top=5)
        .orderBy("place")
        .collect()
    )
    assert [row.feature for row in actual] == [
        "a",
        "doubled",
        "noisy",
        "offset",
        "constant",
    ]
    assert (actual[2].abs_r, actual[4].abs_r) == (
        pytest.approx(abs(frame.noisy.corr(frame.y))),
        None,
    )


def test_missing_value_reports(rows, frame):
    missing_mask = frame.isna()
    ranked_df = profiling.missing_profile(rows, FEATURES, n_top=2).select(
        "place", "feature", "n_missing", "is_top"
    )
    counts = missing_mask.sum()
    assert collect_sorted_rows(ranked_df) == [
        (1, "empty", 400, True),
        (2, "noisy", counts.noisy, True),
        (3, "offset", counts.offset, False),
    ]
    expected_corr = pytest.approx(missing_mask.noisy.corr(missing_mask.offset))
    assert collect_sorted_rows(profiling.missing_correlation(rows, FEATURES)) == [
        ("noisy", "offset", expected_corr, counts.offset)
    ]
    assert profiling.missing_profile(rows, ["a"]).isEmpty()
    assert profiling.missing_correlation(rows, ["noisy"]).isEmpty()


def test_class_balance_excludes_unmapped_labels(numbered):
    balance_df = profiling.class_balance(
        numbered("long", [1, 0, 0, 0, 7, None]), "x", {1: "yes", 0: "no", 2: "absent"}
    )
    assert collect_sorted_rows(balance_df) == [("no", 3, 0.75), ("yes", 1, 0.25)]


@pytest.mark.parametrize(
    ("values", "histogram", "bins"),
    [
        ([0, 1, 2, 3, 4], HistogramSpec("x", 2), [(1, 0, 2, 2), (2, 2, 4, 3)]),
        ([5, 5], HistogramSpec("x", 2), [(1, 4.5, 5, 0), (2, 5, 5.5, 2)]),
        ([-99, 1, 2, 3, 99], HistogramSpec("x", 1, 0.1, 0.9), [(1, 1, 3, 3)]),
        ([1, 2], HistogramSpec("x", 2, 0.4, 0.6), []),
        ([None], HistogramSpec("x"), []),
    ],
)
def test_histograms(numbered, values, histogram, bins):
    assert (
        collect_sorted_rows(
            profiling.histograms(numbered("double", values), {"h": histogram}).drop(
                "histogram"
            )
        )
        == bins
    )


def test_feature_drift_is_measured_in_training_standard_deviations(numbered):
    drift_df = profiling.compute_feature_drift(
        numbered("long", [1, 3, 5, None]), numbered("long", [7, None]), ["x"]
    )
    assert collect_sorted_rows(drift_df) == [("x", 0.25, 0.5, 3, 7, 2, 2)]
