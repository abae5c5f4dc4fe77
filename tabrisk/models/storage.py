"""Saving fitted objects as plain files: one JSON description, with Parquet tables and MLlib models beside it.

Nothing is pickled, so loading runs no stored code and the files can be read by other tools.
"""

from dataclasses import is_dataclass
from functools import partial
from typing import Any, get_args

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabrisk.models.learners import Classifier
from tabrisk.models.preparation import Preparation
from tabrisk.models.risk_model import RiskModel
from tabrisk.models.training_set import ModelInputs
from tabrisk.operators.categories import CategoryValues
from tabrisk.operators.cleaning import Cleaner, CleaningRules
from tabrisk.operators.encoding import Encoder, TableEncoder
from tabrisk.operators.imputation import Imputer, Prior
from tabrisk.operators.lookup import InlineTable, LookupTable
from tabrisk.runtime import run_concurrently
from tabrisk.sources import files

METADATA_FILE = "fitted.json"

_MLLIB_TYPES = (GBTClassificationModel, RandomForestClassificationModel)
_MODEL_TYPES = (RiskModel, Preparation, ModelInputs, *get_args(Classifier))
_CLEANING_TYPES = (Cleaner, CleaningRules, Imputer, Prior)
_ENCODING_TYPES = (
    TableEncoder,
    *get_args(Encoder),
    CategoryValues,
    InlineTable,
    LookupTable,
)
_TYPES = {
    known.__name__: known
    for known in (*_MLLIB_TYPES, *_MODEL_TYPES, *_CLEANING_TYPES, *_ENCODING_TYPES)
}


def save_fitted(spark: SparkSession, fitted: Any, folder: str) -> None:
    """Write a model, a cleaner or an encoder into a new folder that depends on no other files."""
    writes = []

    def describe(value: Any) -> dict[str, Any]:
        part = f"part{len(writes)}"
        if isinstance(value, DataFrame):
            writes.append(partial(value.write.parquet, f"{folder}/{part}"))
            return {"@table": part, "schema": value.schema.jsonValue()}
        for known in _MLLIB_TYPES:
            if isinstance(value, known):
                writes.append(partial(value.save, f"{folder}/{part}"))
                return {"@mllib": known.__name__, "part": part}
        if is_dataclass(value) and type(value).__name__ in _TYPES:
            return {"@type": type(value).__name__, **vars(value)}
        raise TypeError(f"Cannot store a {type(value).__name__}")

    files.write_json(spark, f"{folder}/{METADATA_FILE}", fitted, default=describe)
    run_concurrently(spark, *writes)


def load_fitted(spark: SparkSession, folder: str) -> Any:
    """Read back what ``save_fitted`` wrote."""

    def restore(entry: dict[str, Any]) -> Any:
        if "@table" in entry:
            return spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
                f"{folder}/{entry['@table']}"
            )
        if "@mllib" in entry:
            return _TYPES[entry["@mllib"]].load(f"{folder}/{entry['part']}")
        if "@type" in entry:
            return _TYPES[entry.pop("@type")](**entry)
        return entry

    return files.read_json(spark, f"{folder}/{METADATA_FILE}", object_hook=restore)
