"""Cleaning, encoding and the end-to-end risk model as ``pyspark.ml`` stages, for use in a ``Pipeline``."""

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from tabrisk.models.risk_model import RiskModel
from tabrisk.models.settings import Settings
from tabrisk.models.storage import load_fitted, save_fitted
from tabrisk.operators.cleaning import Cleaner
from tabrisk.operators.encoding import TableEncoder


class FittedStage(Model, MLWritable, MLReadable):
    """Applies a fitted cleaner, encoder or risk model using only the state learned during training."""

    def __init__(self, fitted: Cleaner | TableEncoder | RiskModel):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if isinstance(self.fitted, RiskModel):
            return self.fitted.score(dataset, frozen=True)
        return self.fitted.transform(dataset)

    def write(self) -> MLWriter:
        """Return the ``MLWriter`` used by ``save``."""
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the ``MLReader`` used by ``load``."""
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession)
        save_fitted(self.sparkSession, self._stage.fitted, path)


class _Reader(MLReader):
    def load(self, path: str) -> FittedStage:
        return FittedStage(load_fitted(self.sparkSession, path))


class _RecipeStage(Estimator):
    def __init__(self, settings: Settings):
        super().__init__()
        self.settings = settings


class CleaningStage(_RecipeStage):
    """Computes the statistics required by the configured cleaning rules."""

    def _fit(self, dataset: DataFrame) -> FittedStage:
        settings = self.settings
        return FittedStage(
            Cleaner.fit(
                dataset, settings.cleaning, settings.key, settings.label, settings.seed
            )
        )


class EncodingStage(_RecipeStage):
    """Fits the encoders that convert a cleaned table into a feature matrix of named double columns."""

    def _fit(self, dataset: DataFrame) -> FittedStage:
        return FittedStage(
            TableEncoder.fit(
                dataset, self.settings.encoding, self.settings.key, self.settings.label
            )
        )


class RiskClassifier(_RecipeStage):
    """Runs cleaning, cross-fitting, resampling and model fitting.

    These form a single stage because cross-fitting and resampling must only run during training.
    """

    def __init__(self, settings: Settings, kind: str = "boosted"):
        super().__init__(settings)
        self.kind = kind

    def _fit(self, dataset: DataFrame) -> FittedStage:
        return FittedStage(RiskModel.fit(dataset, self.kind, self.settings))
