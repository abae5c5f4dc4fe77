"""Readers for Parquet and CSV input tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabrisk.operators.frames import nan_to_null
from tabrisk.runtime import materialize
from tabrisk.session import apply_runtime_settings
from tabrisk.sources import files
from tabrisk.sources.csv import read_csv
from tabrisk.sources.schemas import SCHEMAS, get_undeclared_fields


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the declared columns of ``<input_dir>/<name>.parquet`` with NaN as null. Raise if a column is missing."""
    return ParquetInputs(spark, input_dir).read(name)


@dataclass(frozen=True)
class Inputs(ABC):
    """Base class for locating and reading a job's input tables."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_runtime_settings(self.spark)

    @abstractmethod
    def path(self, name: str) -> str:
        """Return the file or directory path of a table."""

    @abstractmethod
    def read_as(
        self,
        name: str,
        schema: StructType,
        *,
        others: bool = False,
        repeatedly: bool = False,
    ) -> DataFrame:
        """Read a table with ``schema``, raising an error that names any missing columns.

        Set ``others`` to include undeclared columns, and ``repeatedly`` if the job scans the table more than once.
        """

    def read(self, name: str, *, repeatedly: bool = False) -> DataFrame:
        """Read a table with its declared schema."""
        return self.read_as(name, SCHEMAS[name], repeatedly=repeatedly)

    def state(self, table_names: Iterable[str]) -> str:
        """Return a fingerprint that changes whenever the files of the given tables change."""
        return files.compute_listing_digest(
            self.spark, [self.path(name) for name in table_names]
        )


@dataclass(frozen=True)
class ParquetInputs(Inputs):
    """Input tables stored at ``<folder>/<name>.parquet``."""

    def path(self, name: str) -> str:
        """Return the file or directory path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read_as(
        self,
        name: str,
        schema: StructType,
        *,
        others: bool = False,
        repeatedly: bool = False,
    ) -> DataFrame:
        """Read a table with ``schema``. ``repeatedly`` is ignored because Parquet is cheap to rescan."""
        return _read_parquet(self.spark, self.path(name), schema, others)


@dataclass(frozen=True)
class CsvInputs(Inputs):
    """CSV files with a header row, or directories of such files, at ``<folder>/<name>.csv``.

    ``file_names`` overrides a table's path, either absolute or relative to ``folder``. Paths ending in .parquet are
    read as Parquet.
    """

    file_names: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = False

    def path(self, name: str) -> str:
        """Return the file or directory path of a table."""
        file_path = self.file_names.get(name, f"{name}.csv")
        return (
            file_path
            if file_path.startswith("/") or ":/" in file_path
            else f"{self.folder}/{file_path}"
        )

    def read_as(
        self,
        name: str,
        schema: StructType,
        *,
        others: bool = False,
        repeatedly: bool = False,
    ) -> DataFrame:
        """Read a table with ``schema``. If ``repeatedly`` is set, materialize CSV as Parquet to avoid reparsing it."""
        if self.path(name).endswith(".parquet"):
            return _read_parquet(self.spark, self.path(name), schema, others)
        df = nan_to_null(
            read_csv(
                self.spark,
                self.path(name),
                schema,
                others=others,
                multiline=self.multiline,
            )
        )
        return materialize(df) if repeatedly else df

    def state(self, table_names: Iterable[str]) -> str:
        """Return a fingerprint of the files and the ``multiline`` parsing option."""
        return super().state(table_names) + (", multiline" if self.multiline else "")


def _read_parquet(
    spark: SparkSession, path: str, schema: StructType, others: bool
) -> DataFrame:
    df = spark.read.parquet(path)
    if missing_columns := get_undeclared_fields(schema, df.schema).names:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing_columns)}")
    return nan_to_null(
        df.to(
            StructType(
                [*schema, *(get_undeclared_fields(df.schema, schema) if others else ())]
            )
        )
    )
