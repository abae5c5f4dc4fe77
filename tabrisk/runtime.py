"""Helpers for persisting intermediate results across executor failures and running independent jobs concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tabrisk.sources import files

MAX_CONCURRENT_JOBS = 10

_WAREHOUSE = "spark.sql.warehouse.dir"

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

_folder_lock = threading.Lock()
_cache_lock = threading.Lock()
_cache_ref_counts: Counter[int] = Counter()
_scratch_scope: ContextVar[list[files.ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Without that setting it lies in the warehouse until the application ends.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            is_local_warehouse = spark.conf.get(_WAREHOUSE).startswith("file:")
            if (
                configured_dir is None
                and is_local_warehouse
                and not sc.master.startswith("local")
            ):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or create_warehouse_folder(spark))
        return sc.getCheckpointDir()


def create_warehouse_folder(spark: SparkSession) -> str:
    """A new folder in ``spark.sql.warehouse.dir`` that lasts until the application ends."""
    folder = files.ScratchFolder(spark, spark.conf.get(_WAREHOUSE).rstrip("/"))
    folder.remove_at_exit()
    return folder.path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving partitioning and order. Use for full scans."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to Parquet in a scratch folder and read them back. Use for column or partition pruning."""
    with scratch_folder(rows.sparkSession) as path:
        files.write_parquet(rows, path, partition_by, codec="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache ``rows`` for repeated passes within the block. Partitions lost to executor failure are recomputed.

    Spark shares one cache entry between equivalent plans, so entries are reference-counted and unpersisted
    only when the last block using them exits.
    """
    plan_hash = rows.semanticHash()
    with _cache_lock:
        if not _cache_ref_counts[plan_hash]:
            rows.persist(level)
        _cache_ref_counts[plan_hash] += 1
    try:
        yield rows
    finally:
        with _cache_lock:
            _cache_ref_counts[plan_hash] -= 1
            if not _cache_ref_counts[plan_hash]:
                del _cache_ref_counts[plan_hash]
                rows.unpersist()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new shared path, deleted when the enclosing ``scratch_scope`` exits, or else at application exit."""
    folder = files.ScratchFolder(spark, get_shared_folder(spark))
    try:
        yield folder.path
    finally:
        if (scope := _scratch_scope.get()) is None:
            folder.remove_at_exit()
        else:
            scope.append(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long-running jobs."""
    folders: list[files.ScratchFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.remove()


class ResourceLimiter:
    """Weighted semaphore that limits the combined resource usage of concurrent blocks."""

    def __init__(self) -> None:
        self._changed = threading.Condition()
        self._taken = 0

    @contextmanager
    def take(self, amount: int, limit: int) -> Iterator[None]:
        """Wait until ``amount`` is available and reserve it for the block. A request above ``limit`` runs alone."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._taken or self._taken + amount <= limit
            )
            self._taken += amount
        try:
            yield
        finally:
            with self._changed:
                self._taken -= amount
                self._changed.notify_all()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run independent actions concurrently so that short jobs share the cluster. Return results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession,
    items: Iterable[Item],
    action: Callable[[Item], Result],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> dict[Item, Result]:
    """Run ``action`` concurrently, once for each distinct item."""
    unique_items = list(dict.fromkeys(items))
    return dict(
        zip(
            unique_items,
            run_concurrently(
                spark,
                *(partial(action, item) for item in unique_items),
                at_once=at_once,
            ),
        )
    )
