"""Exact Shapley values for tree ensembles, computed on one batch of rows within a task.

The value of a feature coalition is the model's expected output when splits on those features follow the row and all
other splits average both branches, weighted by their fraction of training rows (Lundberg, Erion and Lee 2018). This
value is a sum over leaves, so each leaf is solved as a small cooperative game among the features on its path.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Leaf(NamedTuple):
    """A leaf's output, plus the split interval and training cover fraction of each feature on its path."""

    output: float
    features: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    shares: np.ndarray


def expected_value(leaves: Sequence[Leaf]) -> float:
    """Return the base value: the model's expected output when no features are known."""
    return float(sum(leaf.output * leaf.shares.prod() for leaf in leaves))


def shapley_values(leaves: Sequence[Leaf], values: np.ndarray) -> np.ndarray:
    """Compute each feature's contribution to the prediction for each row of ``values``."""
    by_feature = np.ascontiguousarray(values.T)
    contributions = np.zeros_like(by_feature)
    quadratures = {
        n: np.polynomial.legendre.leggauss(n // 2 + 1)
        for n in {len(leaf.features) for leaf in leaves}
    }
    for leaf in leaves:
        n_features = len(leaf.features)
        if n_features == 0:
            continue
        path_values = by_feature[leaf.features]
        in_interval = (path_values > leaf.above[:, None]) & (
            path_values <= leaf.up_to[:, None]
        )
        if 2**n_features < len(values):
            # The result depends only on which intervals a row falls in, so compute it once per bit pattern.
            bits = np.arange(n_features)
            patterns = (np.arange(2**n_features) >> bits[:, None]) & 1
            pattern_idx = (2.0**bits @ in_interval).astype(np.intp)
            leaf_shap = _leaf_shapley_values(
                leaf, patterns, *quadratures[n_features]
            ).take(pattern_idx, axis=1)
        else:
            leaf_shap = _leaf_shapley_values(
                leaf, in_interval, *quadratures[n_features]
            )
        for feature, contribution in zip(leaf.features, leaf_shap):
            contributions[feature] += contribution
    return contributions.T


def _leaf_shapley_values(
    leaf: Leaf, in_interval: np.ndarray, nodes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute one leaf's Shapley values for each column of the features-by-cases matrix ``in_interval``.

    A feature's value is its marginal contribution averaged over t from 0 to 1, where each other feature is known with
    probability t. The integrand is a polynomial in t, so Gauss-Legendre quadrature is exact.
    """
    effects = in_interval - leaf.shares[:, None]
    factors = leaf.shares[:, None] + (nodes[:, None, None] + 1) / 2 * effects
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return (
        leaf.output
        * effects
        * np.tensordot(weights / 2, leave_one_out_products, axes=1)
    )
