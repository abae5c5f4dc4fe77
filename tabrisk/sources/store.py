"""Versioned outputs with atomic overwrites and updates.

An output is a directory of numbered versions. Each write creates a new version, which is committed by writing
its manifest. An interrupted job therefore leaves the previous version readable, and readers never see a partial
write. This module deletes nothing; ``superseded`` lists the versions that are eligible for cleanup.
Concurrent writers to the same output are not supported.
"""

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.functions.sql import quoted
from tabrisk.sources import files

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"

# Pending upserts are merged with the base version on read. Above this count they are compacted into one part, and if
# they also exceed this fraction of the base size the table is rewritten, so cost scales with the volume of changes.
MAX_PENDING_UPSERTS = 8
MAX_PENDING_SHARE = 0.25

# Above this many appended parts, any part no larger than all later parts combined is compacted with them.
# This keeps the part count and write amplification logarithmic in the table size.
MAX_APPENDED_PARTS = 8


@dataclass
class Version:
    """A single version of an output. ``notes`` holds the metadata stored in its manifest."""

    name: str
    path: str
    notes: dict[str, Any] = field(default_factory=dict)


class TransactionId(NamedTuple):
    """An idempotency key for a write: a source and a sequence number that increases within that source."""

    source: str
    number: int = 0


class StoredOutput:
    """A versioned directory whose latest committed version is the current output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_seen = 0

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for number in range(self._highest_number(), 0, -1):
            version = self._version(number)
            if files.exists(self.spark, f"{version.path}/{MANIFEST}"):
                version.notes = files.read_json(
                    self.spark, f"{version.path}/{MANIFEST}"
                )
                return version
        return None

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No finished output at {self.path}")
        return version

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest() is not None

    def superseded(self) -> list[str]:
        """Return the paths of older versions that the current version does not reference."""
        current = self.current()
        versions = map(self._version, sorted(self._version_numbers()))
        older_versions = takewhile(
            lambda version: version.name != current.name, versions
        )
        return [
            version.path
            for version in older_versions
            if version.name not in current.notes.get("parts", ())
        ]

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an exception."""
        version = self._version(self._highest_number() + 1)
        version.notes.update(notes)
        yield version
        files.write_json(self.spark, f"{version.path}/{MANIFEST}", version.notes)
        log.info("Stored %s", version.path)

    def _version(self, number: int) -> Version:
        name = f"v{number:06d}"
        return Version(name, f"{self.path}/{name}")

    def _highest_number(self) -> int:
        """Return the highest version number, including uncommitted versions.

        The last number seen is cached so that a long-running stream does not list the directory on every micro-batch.
        """
        number = self._last_seen
        if not number or not files.exists(self.spark, self._version(number).path):
            number = max(self._version_numbers(), default=0)
        while files.exists(self.spark, self._version(number + 1).path):
            number += 1
        self._last_seen = number
        return number

    def _version_numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in files.list_child_names(self.spark, self.path)
            if re.fullmatch(r"v\d+", name)
        ]


class StoredTable(StoredOutput):
    """A Parquet table that supports overwrites, appends and upserts by key.

    Appends and upserts write only the new rows, and cannot be mixed on the same table.

    Files are range-partitioned and sorted by the ``sort_by`` column or the upsert key, if given. Reads that filter
    on that column can then skip files using Parquet statistics.
    """

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the current version."""
        notes = (version or self.current()).notes
        key, parts = notes["key"], notes["parts"]
        if key is None or len(parts) == 1:
            return self._read_parts(notes, *parts)
        changes_df = self._pending_changes(notes)
        return changes_df.unionByName(
            self._read_parts(notes, parts[0]).join(
                changes_df.select(key), key, "left_anti"
            )
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: str | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        self._write(df, partition_by=partition_by, notes={**notes, "sort_by": sort_by})
        return self.read()

    def has_applied(self, delivery: TransactionId) -> bool:
        """Return whether the transaction has already been applied to the table."""
        return (
            self._notes().get("applied", {}).get(delivery.source, -1) >= delivery.number
        )

    def append(
        self, df: DataFrame, delivery: TransactionId, sort_by: str | None = None
    ) -> None:
        """Append ``df``, unless the transaction has already been applied."""
        notes = self._notes()
        if notes.get("key"):
            raise ValueError(
                f"{self.path} is upserted by {notes['key']} and takes no appends"
            )
        if self.has_applied(delivery):
            return
        parts = notes.get("parts", [])
        self._write(
            df, earlier_parts=parts, notes=_record_transaction(notes, delivery, sort_by)
        )
        if len(parts) >= MAX_APPENDED_PARTS:
            self._fold_appends()

    def upsert(self, df: DataFrame, key: str, delivery: TransactionId) -> None:
        """Upsert ``df`` by a unique, non-null ``key``, unless the transaction has already been applied."""
        if self.has_applied(delivery):
            return
        notes = self._notes()
        parts = notes.get("parts", [])
        self._write(
            df,
            earlier_parts=parts,
            key=key,
            notes=_record_transaction(notes, delivery, key),
        )
        if len(parts) > MAX_PENDING_UPSERTS:
            self._fold_upserts()

    def compact(self) -> None:
        """Rewrite the table as a single self-contained version."""
        notes = self._notes()
        self._write(self.read(), key=notes["key"], notes=notes)

    def _fold_appends(self) -> None:
        notes = self._notes()
        parts, sizes = notes["parts"], self._sizes(notes)
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), None
        )
        if start_index is not None:
            self._write(
                self._read_parts(notes, *parts[start_index:]),
                earlier_parts=parts[:start_index],
                notes=notes,
            )

    def _sizes(self, notes: Mapping[str, Any]) -> list[int]:
        return [
            files.n_bytes(self.spark, f"{self.path}/{part}") for part in notes["parts"]
        ]

    def _fold_upserts(self) -> None:
        notes = self._notes()
        base_size, *pending_sizes = self._sizes(notes)
        if sum(pending_sizes) > MAX_PENDING_SHARE * base_size:
            self.compact()
        else:
            self._write(
                self._pending_changes(notes),
                earlier_parts=notes["parts"][:1],
                key=notes["key"],
                notes=notes,
            )

    def _pending_changes(self, notes: Mapping[str, Any]) -> DataFrame:
        return _get_latest_per_key(
            [self._read_parts(notes, part) for part in notes["parts"][1:]], notes["key"]
        )

    def _read_parts(self, notes: Mapping[str, Any], *parts: str) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(notes["schema"]))
        return reader.parquet(*(f"{self.path}/{part}" for part in parts))

    def _notes(self) -> dict[str, Any]:
        version = self.latest()
        return version.notes if version else {}

    def _write(
        self,
        df: DataFrame,
        *,
        notes: Mapping[str, Any],
        earlier_parts: Sequence[str] = (),
        key: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        if sort_by := notes.get("sort_by"):
            df = df.repartitionByRange(quoted(sort_by)).sortWithinPartitions(
                quoted(sort_by)
            )
        with self.publish(**notes) as version:
            files.write_parquet(df, version.path, partition_by)
            version.notes.update(
                schema=df.schema.jsonValue(),
                key=key,
                parts=[*earlier_parts, version.name],
            )


def _record_transaction(
    notes: Mapping[str, Any], delivery: TransactionId, sort_by: str | None
) -> dict[str, Any]:
    applied_txns = {**notes.get("applied", {}), delivery.source: delivery.number}
    return {
        **notes,
        "applied": applied_txns,
        "last_source": delivery.source,
        "sort_by": sort_by,
    }


def _get_latest_per_key(upsert_dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Return the latest row for each key, given upserts ordered from oldest to newest."""
    if len(upsert_dfs) == 1:
        return upsert_dfs[0]
    indexed_dfs = (
        df.withColumn("_upsert", F.lit(i)) for i, df in enumerate(upsert_dfs)
    )
    row_num = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("_upsert")))
    return (
        reduce(DataFrame.unionByName, indexed_dfs)
        .withColumn("_age", row_num)
        .filter("_age = 1")
        .drop("_upsert", "_age")
    )
