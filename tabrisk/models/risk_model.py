"""A trained model bundled with the preprocessing needed to score an enriched table."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tabrisk.models.learners import Classifier, applied_parameters, fit_classifier
from tabrisk.models.preparation import Preparation, PreparedTable
from tabrisk.models.settings import Settings
from tabrisk.models.training_set import FEATURES_COLUMN, TrainingSet, assemble_features
from tabrisk.models.trees import TreeEnsemble
from tabrisk.operators.metrics import prediction


@dataclass(frozen=True)
class RiskModel:
    """A fitted pipeline: cleaning rules and statistics, encodings, a classifier and its decision threshold."""

    kind: str
    parameters: Mapping[str, Any]
    preparation: Preparation
    classifier: Classifier
    threshold: float

    @classmethod
    def fit(cls, train: DataFrame, kind: str, settings: Settings) -> "RiskModel":
        """Clean, cross-fit, resample and weight the training rows, and fit one model without tuning."""
        prepared = PreparedTable.fit(train, settings)
        return cls.fit_prepared(
            prepared, prepared.training_set(), kind, settings.parameters.get(kind, {})
        )

    @classmethod
    def fit_prepared(
        cls,
        prepared: PreparedTable,
        training: TrainingSet,
        kind: str,
        parameters: Mapping[str, Any],
    ) -> "RiskModel":
        """Fit on already preprocessed data, so that several models can reuse it."""
        settings = prepared.settings
        classifier = fit_classifier(kind, training, parameters, settings.seed)
        return cls(
            kind,
            applied_parameters(kind, parameters),
            prepared.preparation,
            classifier,
            settings.threshold,
        )

    @property
    def key(self) -> str:
        """The column that identifies a row."""
        return self.preparation.key

    @property
    def label(self) -> str:
        """The column that the model predicts."""
        return self.preparation.label

    @property
    def features(self) -> list[str]:
        """The columns of the feature matrix."""
        return self.preparation.encoder.features

    @property
    def is_explainable(self) -> bool:
        """Whether scores can be decomposed into feature contributions, which requires a tree model."""
        return isinstance(self.classifier, TreeEnsemble)

    def score(self, df: DataFrame, *, frozen: bool = False) -> DataFrame:
        """Return the feature matrix for enriched rows, with ``score`` and ``prediction`` added.

        Cleaning uses the batch's statistics, or the training statistics if ``frozen``.
        """
        return self.score_matrix(self.preparation.matrix(df, frozen=frozen))

    def score_matrix(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` to rows that are already cleaned and encoded."""
        scored_df = self.classifier.score(self._assembled(encoded_df))
        return scored_df.drop(FEATURES_COLUMN).withColumn(
            "prediction", prediction(self.threshold)
        )

    def explain(self, encoded_df: DataFrame) -> DataFrame:
        """Return the exact Shapley contribution to the score for each row and feature."""
        return self._trees().explain(self._assembled(encoded_df), self.key)

    def feature_importance(self, encoded_df: DataFrame, n_top: int = 10) -> DataFrame:
        """Return the ``n_top`` features with the largest mean absolute contribution across all rows."""
        return self._trees().feature_importance(self._assembled(encoded_df), n_top)

    def _assembled(self, encoded_df: DataFrame) -> DataFrame:
        return encoded_df.select("*", assemble_features(self.features))

    def _trees(self) -> TreeEnsemble:
        if not isinstance(self.classifier, TreeEnsemble):
            raise ValueError(
                f"Only tree models can be explained, not a {self.kind} model"
            )
        return self.classifier
