"""Configuration for data preparation, model tuning and evaluation."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, TypeVar

from tabrisk.functions.draws import DEFAULT_SEED
from tabrisk.operators.cleaning import CleaningRules
from tabrisk.operators.encoding import EncodingRules
from tabrisk.operators.metrics import DEFAULT_THRESHOLD, METRICS

Section = TypeVar("Section")


@dataclass(frozen=True)
class Resampling:
    """Settings for resampling training data to a target positive-to-negative ``ratio``.

    The method is 'under' (drop negatives), 'over' (add synthetic positives, then apply nearest-neighbour
    cleaning) or 'none'.
    """

    method: str = "none"
    ratio: float = 1.0

    def __post_init__(self) -> None:
        if self.method not in ("under", "over", "none"):
            raise ValueError(
                f"Unknown resampling method {self.method!r}; choose from under, over, none"
            )
        if not 0 < self.ratio <= 1:
            raise ValueError(
                f"The resampling ratio must lie above 0 and up to 1, not {self.ratio}"
            )


@dataclass(frozen=True)
class SearchSpace:
    """A hyperparameter grid, searched exhaustively or by randomly sampling ``n_candidates`` combinations."""

    grid: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    n_candidates: int | None = None


@dataclass(frozen=True)
class FeaturePruning:
    """Feature selection thresholds.

    A feature is dropped if its importance relative to the top feature is below ``min_importance``, or its
    correlation with a retained feature exceeds ``max_correlation``.
    """

    min_importance: float = 0.01
    max_correlation: float = 0.7


@dataclass(frozen=True)
class Settings:
    """Modelling configuration for one table.

    Attributes:
        key: The primary key column.
        label: The binary (0/1) label column.
        label_codes: Maps raw label values to 0 and 1, such as ``{'yes': 1, 'no': 0}``.
        parameters: Hyperparameters per model, used unless a search overrides them.
        searches: Search space per model. A model without one is trained once.
        baselines: Models used only for comparison, which are never saved as the best model.
    """

    key: str
    label: str
    label_codes: Mapping[Any, int] | None = None
    cleaning: CleaningRules = field(default_factory=CleaningRules)
    encoding: EncodingRules = field(default_factory=EncodingRules)
    resampling: Resampling = field(default_factory=Resampling)
    parameters: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    searches: Mapping[str, SearchSpace] = field(default_factory=dict)
    pruning: FeaturePruning = field(default_factory=FeaturePruning)
    baselines: Sequence[str] = ("dummy", "logistic")
    validation_share: float = 0.2
    n_folds: int = 5
    threshold: float = DEFAULT_THRESHOLD
    primary_metric: str = "roc_auc"
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.primary_metric not in METRICS:
            raise ValueError(
                f"Unknown metric {self.primary_metric!r}; choose from {', '.join(METRICS)}"
            )

    def describe(self, *names: str) -> str:
        """Serialize the named settings to JSON, to check later whether a saved output was produced with them."""
        return json.dumps({name: getattr(self, name) for name in names}, default=vars)

    def changes_to_keep(self, columns: Sequence[str]) -> dict[str, Any]:
        """Return overrides for ``updated`` that keep only ``columns`` and remove rules requiring other columns."""
        cleaning = {
            section: {
                name: rule
                for name, rule in getattr(self.cleaning, section).items()
                if name in columns
            }
            for section in ("rare", "casts")
        }
        encoding = {
            rule: [name for name in names if name in columns]
            for rule, names in vars(self.encoding).items()
        }
        return {"cleaning": {"keep": list(columns), **cleaning}, "encoding": encoding}

    def updated(self, overrides: Mapping[str, Any]) -> "Settings":
        """Return a copy with overrides applied from a plain mapping, such as a parsed settings file.

        Inside ``cleaning``, ``encoding``, ``resampling``, ``pruning`` and each model's parameters and search, only the
        specified fields are overridden. Setting a search to ``None`` removes it.
        """
        merged = dict(overrides)
        for section in merged.keys() & {
            "cleaning",
            "encoding",
            "resampling",
            "pruning",
        }:
            merged[section] = _changed(getattr(self, section), merged[section])
        searches = dict(self.searches)
        for model, search in overrides.get("searches", {}).items():
            searches[model] = (
                None
                if search is None
                else _changed(searches.get(model, SearchSpace()), search)
            )
        merged["searches"] = {
            model: search for model, search in searches.items() if search
        }
        merged["parameters"] = {
            model: {**self.parameters.get(model, {}), **params}
            for model, params in {
                **self.parameters,
                **overrides.get("parameters", {}),
            }.items()
        }
        return _changed(self, merged)


def _changed(section: Section, overrides: Mapping[str, Any]) -> Section:
    if unknown := sorted(overrides.keys() - vars(section).keys()):
        raise ValueError(
            f"Unknown setting(s) {', '.join(unknown)}; choose from {', '.join(vars(section))}"
        )
    return replace(section, **overrides)
