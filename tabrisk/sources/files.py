"""File system utilities for any Hadoop-compatible path (local, HDFS or an object store)."""

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

# A task buffers one row group for each partition that it writes to.
PARTITIONED_ROW_GROUP_BYTES = 16 * 2**20


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def n_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def compute_listing_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint of the data files at or under ``paths`` without opening them.

    The fingerprint changes when a file is added, removed or rewritten.
    """
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    n_files, digest = listing_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).collect()[0]
    return f"{n_files} files, {digest}"


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str | None = None
) -> None:
    """Write ``df`` to a new Parquet directory. Dictionary encoding is disabled for doubles, which rarely repeat."""
    double_columns = (
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    )
    options: dict[str, Any] = {
        f"parquet.enable.dictionary#{name}": False for name in double_columns
    }
    if partition_by:
        options["parquet.block.size"] = PARTITIONED_ROW_GROUP_BYTES
    df.write.options(**options).parquet(
        path, partitionBy=list(partition_by) or None, compression=codec
    )


def write_json(
    spark: SparkSession, path: str, content: Any, **dump_options: Any
) -> None:
    """Write a new JSON file atomically by renaming a temporary file."""
    text = json.dumps(content, indent=1, **dump_options)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}")


def read_json(spark: SparkSession, path: str, **load_options: Any) -> Any:
    """Read a small JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes(), **load_options)
    finally:
        stream.close()


class ScratchFolder:
    """A randomly named temporary directory under ``parent``. This package never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
