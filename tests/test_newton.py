"""Tests for Newton's method on ill-conditioned features and for input caching across iterations."""

import numpy as np
import pytest

from tabrisk.models import newton
from tabrisk.models.newton import DesignLayout, Problem, minimise
from tabrisk.runtime import cached


@pytest.mark.parametrize("scale", [1e3, 1e6, 1e12])
def test_collinear_features_do_not_change_scores(table, scale):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(500, 2)) * scale
    labels = (
        (base @ [1, -2] / scale + rng.logistic(size=500) > 0).astype(float).tolist()
    )
    collinear = np.column_stack(
        [base, base[:, 0], 3 * base[:, 1], base.sum(axis=1), np.zeros(500)]
    )

    def build_problem(matrix):
        df = table(
            "label double, weight double, values array<double>",
            zip(labels, [1.0] * 500, matrix.tolist()),
        )
        n_features = matrix.shape[1]
        return Problem(
            df,
            2,
            DesignLayout(
                np.zeros(n_features, bool),
                np.zeros(n_features),
                np.array([n_features + 1]),
            ),
        )

    base_coefs, collinear_coefs = minimise(
        [build_problem(base), build_problem(collinear)], c=1.0, max_passes=15
    )
    np.testing.assert_allclose(
        collinear @ collinear_coefs[:-1] + collinear_coefs[-1],
        base @ base_coefs[:-1] + base_coefs[-1],
        atol=1e-5,
    )


def test_solver_caches_blocks_instead_of_individual_rows(spark, monkeypatch):
    cached_dfs = []
    monkeypatch.setattr(
        newton, "cached", lambda df: cached_dfs.append(df) or cached(df)
    )
    columns = (
        "double(id % 8 < 2) AS label",
        "1D AS weight",
        "array(double(id % 2)) AS values",
    )
    design = DesignLayout(np.zeros(1, bool), np.zeros(1), np.array([2]))
    (coefs,) = minimise(
        [Problem(spark.range(0, 4000, 1, 2).selectExpr(*columns), 2, design)],
        c=1.0,
        max_passes=15,
    )
    np.testing.assert_allclose(coefs, [0, np.log(1 / 3)], atol=1e-9)
    assert cached_dfs[0].count() == 2


def test_cache_is_reference_counted_and_released_on_error(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(7)) as df:
        with cached(spark.range(7)):
            pass
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory
