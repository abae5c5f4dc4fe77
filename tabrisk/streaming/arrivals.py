"""Streaming file sources and exactly-once micro-batch writes to stored tables.

Spark may replay the last micro-batch after a restart. Each batch therefore carries a ``TransactionId`` with its
batch ID, which a stored table commits together with the data and uses to skip duplicate writes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabrisk.operators.frames import nan_to_null
from tabrisk.runtime import scratch_scope
from tabrisk.sources.schemas import SCHEMAS
from tabrisk.sources.store import TransactionId


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table_or_schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, using the given schema or the schema of the named table."""
    reader = spark.readStream.schema(
        SCHEMAS[table_or_schema]
        if isinstance(table_or_schema, str)
        else table_or_schema
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nan_to_null(reader.parquet(input_dir))


def read_text_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from a directory as ``file_name`` and ``raw_line`` columns."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(input_dir).select(
        "_metadata.file_name", F.col("value").alias("raw_line")
    )


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint location on shared storage. Restarting with the same location resumes the query.
        interval: Processing-time trigger interval, such as '1 minute'. If unset, the query processes all
            available files and then stops.
    """

    checkpoint: str
    interval: str | None = None


def start(
    stream_df: DataFrame,
    config: Progress,
    batch_fn: Callable[[DataFrame, TransactionId], None],
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_fn`` with each micro-batch and its transaction ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_fn(batch_df, TransactionId(f"stream {query_id}", batch_id))

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option("checkpointLocation", config.checkpoint)
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
