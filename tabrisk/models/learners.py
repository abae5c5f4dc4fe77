"""The four model types, with their default hyperparameters and parameter validation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from tabrisk.models.linear import MAX_PASSES, LogisticModel, PriorGuesser
from tabrisk.models.training_set import TrainingSet
from tabrisk.models.trees import TreeEnsemble, fit_boosted, fit_forest
from tabrisk.runtime import run_concurrently

Classifier = PriorGuesser | LogisticModel | TreeEnsemble

DEFAULT_PARAMETERS: dict[str, dict[str, Any]] = {
    "dummy": {},
    "logistic": {"c": 0.1, "class_weight": "balanced", "max_passes": MAX_PASSES},
    "forest": {
        "n_trees": 170,
        "max_depth": 8,
        "min_leaf_rows": 10,
        "row_share": 0.5,
        "features_per_split": "sqrt",
        "impurity": "gini",
        "max_bins": 32,
        "class_weight": "balanced",
    },
    "boosted": {
        "n_trees": 150,
        "max_depth": 3,
        "learning_rate": 0.05,
        "min_leaf_rows": 50,
        "row_share": 0.75,
        "feature_share": 0.5,
        "max_bins": 32,
        "class_weight": "balanced",
    },
}
MODEL_KINDS = tuple(DEFAULT_PARAMETERS)
TREE_KINDS = ("forest", "boosted")

# MLlib lacks some parameters that are common in tuning grids. This one is partially supported.
APPROXIMATED_PARAMETERS = {"boosted": ("redraw_every",)}
# These are accepted and reported, but have no effect.
IGNORED_PARAMETERS = {
    "forest": ("max_leaves", "min_split_rows"),
    "boosted": ("max_leaves", "min_gain", "l1", "l2"),
}


def not_honoured(kind: str, requested: Iterable[str]) -> list[str]:
    """Return the requested parameters that this model type ignores."""
    return [name for name in requested if name in IGNORED_PARAMETERS.get(kind, ())]


def applied_parameters(kind: str, requested: Mapping[str, Any]) -> dict[str, Any]:
    """Return the effective training parameters, including defaults. Raise ``ValueError`` for unknown names.

    Supported parameters are applied as given, except for ``redraw_every``: 0 uses all rows, and any other interval
    resamples them for each tree.
    """
    if kind not in MODEL_KINDS:
        raise ValueError(
            f"Unknown model {kind!r}; choose from {', '.join(MODEL_KINDS)}"
        )
    known = {
        *DEFAULT_PARAMETERS[kind],
        *APPROXIMATED_PARAMETERS.get(kind, ()),
        *IGNORED_PARAMETERS.get(kind, ()),
    }
    if unknown := sorted(requested.keys() - known):
        raise ValueError(
            f"Unknown parameter(s) {', '.join(unknown)} for the {kind} model"
        )
    effective_params = {
        name: requested.get(name, default)
        for name, default in DEFAULT_PARAMETERS[kind].items()
    }
    if requested.get("redraw_every") == 0:
        effective_params["row_share"] = 1.0
    return effective_params


def fit_classifier(
    kind: str, training: TrainingSet, parameters: Mapping[str, Any], seed: int
) -> Classifier:
    """Fit one model to a training set."""
    effective_params = applied_parameters(kind, parameters)
    if kind == "dummy":
        return PriorGuesser.fit(training.sizes, training.key, seed)
    if kind == "logistic":
        return LogisticModel.fit(training, **effective_params)
    return (fit_forest if kind == "forest" else fit_boosted)(
        training, seed, **effective_params
    )


def fit_each(
    kind: str,
    training_sets: Sequence[TrainingSet],
    parameters: Mapping[str, Any],
    seed: int,
) -> Sequence[Classifier]:
    """Fit one model per training set. Logistic models share passes over the data; the others train concurrently."""
    if kind == "logistic":
        return LogisticModel.fit_each(
            training_sets, **applied_parameters(kind, parameters)
        )
    fit_tasks = (
        partial(fit_classifier, kind, training, parameters, seed)
        for training in training_sets
    )
    return run_concurrently(training_sets[0].rows.sparkSession, *fit_tasks)
