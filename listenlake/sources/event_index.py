"""Look up stored events by id without shuffling the full history.

A retried event can have any timestamp, so the original may be in any date partition. The index
maps each id to its date and is bucketed by id. A lookup therefore shuffles only the requested ids,
and then reads only the table partitions that contain them.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from listenlake.operators.sizing import estimate_partition_count
from listenlake.session import shuffle_partitions
from listenlake.sources.batch_tables import PartitionedTable
from listenlake.sources.storage import Location
from listenlake.sources.workspace import materialize

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000


class EventIndex:
    """An index from ``event_id`` to ``event_date`` for a date-partitioned event table.

    The index is append-only, and entries are written before their events are published. A stale
    entry, or one from a failed batch, only causes an unnecessary partition scan.
    """

    def __init__(self, spark: SparkSession, table: PartitionedTable):
        self._spark = spark
        self._table = table
        self._path = f"{table.path}/_index/entries"
        self._buckets = Location(spark, f"{table.path}/_index/buckets")

    def add(self, events: DataFrame) -> None:
        """Index the ``event_id`` and ``event_date`` of events that are about to be stored."""
        self._write(events, self._bucket_count(events), overwrite=False)

    def stored_versions(self, events: DataFrame) -> DataFrame:
        """Return a materialized copy of the table rows whose id appears in ``events``."""
        if self._table.is_new():
            return self._table.read()
        # Use the lookup ids as the hash join's build side, so the index is streamed without a sort.
        lookup_ids = events.select("event_id").hint("shuffle_hash")
        with self._registered(self._bucket_count(events)) as table_name:
            entries = self._spark.table(table_name).join(
                lookup_ids, "event_id", "left_semi"
            )
            entries = materialize(entries, "known-events")
        candidates = self._table.read(self._table.partitions_of(entries))
        return materialize(
            candidates.join(entries, "event_id", "left_semi"), "stored-events"
        )

    def _bucket_count(self, events: DataFrame) -> int:
        """Return the bucket count. First use fixes it and backfills the index from the table.

        One task sorts all rows written to a bucket, so a larger initial load gets more buckets.
        """
        if not (self._buckets.exists() and self._buckets.read_text()):
            estimate = max(
                estimate_partition_count(events),
                estimate_partition_count(self._table.read()),
            )
            num_buckets = max(
                shuffle_partitions(self._spark), min(estimate, MAX_BUCKETS)
            )
            if not self._table.is_new():
                self._write(self._table.read(), num_buckets, overwrite=True)
            self._buckets.write_text(str(num_buckets))
        return int(self._buckets.read_text())

    def _write(self, events: DataFrame, num_buckets: int, overwrite: bool) -> None:
        entries = events.select("event_id", "event_date").repartition(
            num_buckets, "event_id"
        )
        with self._registered(num_buckets) as table_name:
            entries.write.insertInto(table_name, overwrite)

    @contextmanager
    def _registered(self, num_buckets: int) -> Iterator[str]:
        """Temporarily register the index as an external table, as bucketing needs the catalog."""
        table_name = f"event_index_{uuid.uuid4().hex}"
        folder = Location(self._spark, self._path)
        folder.make_folder()
        self._spark.sql(
            f"CREATE TABLE {table_name} (event_id bigint, event_date date) USING parquet "
            f"CLUSTERED BY (event_id) INTO {num_buckets} BUCKETS LOCATION {{folder}}",
            folder=folder.address(),
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
