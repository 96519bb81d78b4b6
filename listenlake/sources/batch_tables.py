"""Parquet tables that apply each batch of changes exactly once.

The tables are plain partitioned folders. Updating several partitions is not atomic, so a batch is
staged first and then published. If the job fails in between, the next run publishes the same
staged files, and reads raise an error until it does. A table supports only one writer at a time.

Publishing only renames files, so every row is written once. As with full table overwrites, the
data that a batch replaces is archived under ``_replaced``.
"""

import json
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listenlake.sources.files import (
    list_partition_folders,
    read_partitions,
    write_partitions,
)
from listenlake.sources.journal import Journal
from listenlake.sources.publishing import REPLACED
from listenlake.sources.storage import Location

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IncompletePublishError(RuntimeError):
    """A batch is still being published, or its job failed mid-publish and must be rerun."""


class PartitionChange(NamedTuple):
    """``rows`` overwrite the ``rewritten`` partitions and are appended to any other partition."""

    rows: DataFrame
    rewritten: Sequence = ()


class PartitionedTable:
    """A table partitioned by a low-cardinality date, integer or simple string column."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        self._spark = spark
        self.path = path
        self._schema = schema
        self.partition_by = partition_by
        self._staged_path = f"{path}/_batches/staged"
        self._staged_note = Location(spark, f"{path}/_batches/staged.json")
        self._changes = Journal(spark, f"{path}/_batches/changes")
        self.applied = Journal(spark, f"{path}/_batches/applied")

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if manifest := self._unfinished():
            raise IncompletePublishError(f"batch {manifest['batch']} of {self.path}")
        return read_partitions(
            self._spark, self.path, self._folders(partitions), self._schema
        )

    def is_new(self) -> bool:
        """Return whether the table is empty, in which case a batch needs no merge."""
        return not self._folders()

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        return [folder.partition("=")[2] for folder in self._folders()]

    def versions(self) -> dict[str, str]:
        """Map each partition to a fingerprint that changes whenever its rows may have changed."""
        root = Location(self._spark, self.path)
        return {
            value: (root / f"{self.partition_by}={value}").version()
            for value in self.partitions()
        }

    def size(self, partition: object) -> int:
        """Return the size of a partition in bytes."""
        root = Location(self._spark, self.path)
        return sum((root / folder).size() for folder in self._folders([partition]))

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition values in ``rows``."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def apply(self, batch: str, build_change: Callable[[], PartitionChange]) -> bool:
        """Apply the result of ``build_change``. Return False if ``batch`` was already applied."""
        self.recover()
        if batch in self.applied:
            return False
        change = build_change()
        write_partitions(change.rows, self._staged_path, self.partition_by, "static")
        rewritten = self._folders(change.rewritten)
        self._changes.record(
            batch, json.dumps(sorted({*self._staged_folders(), *rewritten}))
        )
        self._staged_note.write_text(
            json.dumps({"batch": batch, "rewritten": rewritten})
        )
        self._publish(batch, rewritten)
        return True

    def changed_by(self, batch: str) -> list[str]:
        """Return the partitions that an applied batch appended to or overwrote, as strings."""
        return [
            folder.partition("=")[2]
            for folder in json.loads(self._changes.details(batch))
        ]

    def recover(self) -> None:
        """Complete any batch that a previous run left partially published."""
        if manifest := self._unfinished():
            self._publish(manifest["batch"], manifest["rewritten"])

    def _unfinished(self) -> dict | None:
        if not self._staged_note.exists():
            return None
        try:
            manifest = json.loads(self._staged_note.read_text())
        except json.JSONDecodeError:
            # A partially written manifest means that publishing never started.
            return None
        return None if manifest["batch"] in self.applied else manifest

    def _folders(self, partitions: Collection | None = None) -> list[str]:
        """Return the existing folders for the given partitions, or for all of them by default."""
        existing = list_partition_folders(self._spark, self.path, self.partition_by)
        if partitions is None:
            return existing
        names = (_NULL_PARTITION if value is None else value for value in partitions)
        return sorted(
            {f"{self.partition_by}={name}" for name in names}.intersection(existing)
        )

    def _staged_folders(self) -> list[str]:
        return list_partition_folders(self._spark, self._staged_path, self.partition_by)

    def _publish(self, batch: str, rewritten: Sequence[str]) -> None:
        """Archive overwritten partitions and move staged files in. Retries skip completed moves."""
        root = Location(self._spark, self.path)
        staging = Location(self._spark, self._staged_path)
        archive = root / REPLACED / quote(batch, safe="")
        for folder in rewritten:
            if not (archive / folder).exists():
                (root / folder).move_to(archive / folder)
        for folder in self._staged_folders():
            (staging / folder).move_files_to(root / folder)
        self.applied.record(batch)


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with batch, not table, size.

    ``reduce`` merges any rows, including its own previous output, into one row per key. Even a
    small batch has keys spread across a large table, so it is not merged immediately. It is
    appended to the ``recent`` partition, which ``read`` merges with the ``settled`` one. Once
    ``recent`` reaches ``recent_share`` of the bytes in ``settled``, the next batch compacts both.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        reduce: Callable[[DataFrame], DataFrame],
        recent_share: float = 0.2,
    ):
        self._table = PartitionedTable(spark, path, f"{schema}, part string", "part")
        self._columns = StructType.fromDDL(schema).names
        self._reduce = reduce
        self._recent_share = recent_share
        self.applied = self._table.applied

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        stored = self._table.read().drop("part")
        return (
            stored if self._table.read(["recent"]).isEmpty() else self._reduce(stored)
        )

    def upsert(self, batch: str, rows: DataFrame) -> bool:
        """Upsert ``rows``, scanning them once. Return False if ``batch`` was already applied."""
        return self._table.apply(
            batch, lambda: self._change(rows.select(*self._columns))
        )

    def _change(self, rows: DataFrame) -> PartitionChange:
        table = self._table
        if table.size("recent") < self._recent_share * table.size("settled"):
            return PartitionChange(
                self._reduce(rows).withColumn("part", F.lit("recent"))
            )
        compacted = self._reduce(table.read().drop("part").unionByName(rows))
        return PartitionChange(
            compacted.withColumn("part", F.lit("settled")), ["settled", "recent"]
        )
