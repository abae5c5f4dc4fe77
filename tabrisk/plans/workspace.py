"""The shared directory where jobs read and write tables, models, reports and scores."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.credit.features import ADDED_COLUMNS
from tabrisk.models.risk_model import RiskModel
from tabrisk.models.storage import load_fitted, save_fitted
from tabrisk.operators.sampling import TRAIN, VALIDATION
from tabrisk.runtime import map_concurrently
from tabrisk.session import apply_runtime_settings
from tabrisk.sources.schemas import SCHEMAS, get_undeclared_fields
from tabrisk.sources.store import StoredOutput, StoredTable


@dataclass(frozen=True)
class TrainingTable:
    """One version of the stored training table: the enriched applicants with their ``split`` column."""

    rows: DataFrame
    typical_days_employed: float | None
    n_delivered: int
    version: str

    def copies_removed(self) -> int:
        """Return the number of exact duplicates removed from the input applications."""
        return self.n_delivered - self.rows.count()

    @property
    def train(self) -> DataFrame:
        """The training split. Only its partition is read."""
        return self.rows.filter(F.col("split") == TRAIN).drop("split")

    @property
    def validation(self) -> DataFrame:
        """The validation split, held out from all model fitting."""
        return self.rows.filter(F.col("split") == VALIDATION).drop("split")


@dataclass(frozen=True)
class StoredModel:
    """A loaded model, its required application schema, and the median tenure used to enrich its training data."""

    model: RiskModel
    application_schema: StructType
    typical_days_employed: float | None
    version: str


class Workspace:
    """Manages the locations of all stored outputs under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_runtime_settings(spark)
        self.root = root.rstrip("/")

    def table(self, name: str) -> StoredTable:
        """Return the table at the given path relative to the workspace root."""
        return StoredTable(self.spark, f"{self.root}/{name}")

    @property
    def training_output(self) -> StoredTable:
        """The output location of the prepared training table."""
        return self.table("training_table")

    def model_output(self, name: str) -> StoredOutput:
        """Return the output location of the named model."""
        return StoredOutput(self.spark, f"{self.root}/models/{_validate_name(name)}")

    def submission_output(self, model_name: str) -> StoredOutput:
        """Return the output location of the named model's submission file."""
        return StoredOutput(
            self.spark, f"{self.root}/{_validate_name(model_name)}_submission"
        )

    def load_training_table(self) -> TrainingTable:
        """Load the current version of the training table."""
        version = self.training_output.current()
        df = self.training_output.read(version)
        metadata = version.notes
        return TrainingTable(
            df, metadata["typical_days_employed"], metadata["n_delivered"], version.name
        )

    def save_model(
        self,
        name: str,
        model: RiskModel,
        table: TrainingTable,
        basis: Mapping | None = None,
    ) -> None:
        """Save a model trained on ``table``, overwriting any existing model with the same name."""
        base_schema = SCHEMAS["new_applications"]
        input_columns = set(model.preparation.encoder.origins) - set(ADDED_COLUMNS)
        required_fields = [
            *base_schema,
            *(
                field
                for field in get_undeclared_fields(table.rows.schema, base_schema)
                if field.name in input_columns
            ),
        ]
        metadata = {
            "made_from": table.version,
            "basis": basis,
            "n_rows": table.train.count(),
            "application_schema": StructType(required_fields).jsonValue(),
        }
        with self.model_output(name).publish(
            typical_days_employed=table.typical_days_employed, **metadata
        ) as version:
            save_fitted(self.spark, model, version.path)

    def load_model(self, name: str) -> StoredModel:
        """Load the named model, raising ``FileNotFoundError`` with its name if it does not exist."""
        version = self.model_output(name).latest()
        if version is None:
            raise FileNotFoundError(f"No model named {name!r} is stored in {self.root}")
        model = load_fitted(self.spark, version.path)
        schema = StructType.fromJson(version.notes["application_schema"])
        return StoredModel(
            model, schema, version.notes["typical_days_employed"], version.name
        )

    def write_reports(
        self, job: str, reports: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write a job's reports concurrently under ``reports/<job>/``, and return the stored tables."""
        return map_concurrently(
            self.spark,
            reports,
            lambda name: self.report(job, name).replace(reports[name]),
        )

    def build_reports(
        self, job: str, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Like ``write_reports``, but also builds the reports concurrently. Use when building runs Spark actions."""
        return map_concurrently(
            self.spark,
            builders,
            lambda name: self.report(job, name).replace(builders[name]()),
        )

    def report(self, job: str, name: str) -> StoredTable:
        """Return the table that stores the named report of a job."""
        return self.table(f"reports/{job}/{name}")


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[^\W_][\w.-]*", name):
        raise ValueError(
            f"A model name takes letters, digits, dots, dashes and underscores, not {name!r}"
        )
    return name
