"""The listening fact table: an initial full load followed by incremental updates."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listenlake.operators.dimensions import enrich_events, with_song
from listenlake.operators.events import (
    EVENT_COLUMNS,
    clean_activity,
    dedup_events,
    event_date,
)
from listenlake.operators.joins import lookup
from listenlake.operators.sessions import sessionize
from listenlake.sources.batch_tables import PartitionChange, PartitionedTable
from listenlake.sources.event_index import EventIndex
from listenlake.sources.files import rebalance_for_write, read_parquet, write_parquet
from listenlake.sources.publishing import publish
from listenlake.sources.tables import EVENT_SCHEMA
from listenlake.sources.warehouse import Partitions
from listenlake.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

FACT_SCHEMA = (
    f"{EVENT_SCHEMA}, artist_id bigint, session_no bigint, event_date date, event_hour int, "
    "is_weekend boolean, completion double"
)


def build_fact_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return one row per event with its dimension keys, session and derived measures."""
    return _enrich_fact_rows(sessionize(events), songs)


def write_listening_fact(events: DataFrame, songs: DataFrame, path: str) -> DataFrame:
    """Write the full fact table for ``events``, partitioned by date, and return it."""
    return publish(build_fact_rows(events, songs), path, "event_date")


def open_fact_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the fact table for incremental updates."""
    return PartitionedTable(spark, path, FACT_SCHEMA, "event_date")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored fact table."""
    return (
        open_fact_table(spark, path)
        .read()
        .select(*StructType.fromDDL(FACT_SCHEMA).names)
    )


def get_fact_partitions(spark: SparkSession, path: str) -> Partitions:
    """Return the partition versions, which let a warehouse copy only the changed dates."""
    return Partitions("event_date", open_fact_table(spark, path).versions())


def refresh_dates(songs: DataFrame, path: str, dates: Sequence[date]) -> DataFrame:
    """Rewrite ``dates`` with the current catalog, reading no other partitions; return the table."""
    table = open_fact_table(songs.sparkSession, path)
    batch_id = f"refresh-{uuid.uuid4().hex}"

    def build_change() -> PartitionChange:
        # Rebalance: the join sends a popular song's events to one task, which would sort them on write.
        return PartitionChange(
            rebalance_for_write(
                _enrich_fact_rows(table.read(dates), songs), "event_date"
            ),
            dates,
        )

    table.apply(batch_id, build_change)
    return read_fact(songs.sparkSession, path)


@scratch_scope()
def extend_fact(raw: DataFrame, songs: DataFrame, path: str, since: date) -> DataFrame:
    """Upsert the activity received on or after ``since`` and return the table.

    This is the daily job. Late-arriving events always go to their event date's partition.
    Reprocessing rows is idempotent, so ``since`` may be any date up to that of the last run. A
    late event can renumber its user's later sessions. Only partitions with changed rows are
    rewritten, and reads go back at most one day before the earliest new event.
    """
    spark = raw.sparkSession
    table = open_fact_table(spark, path)
    table.recover()
    index = EventIndex(spark, table)
    recent_activity = raw.filter(
        F.col("received_at") >= F.lit(since).cast("timestamp_ntz")
    )
    incoming = materialize(clean_activity(recent_activity), "incoming")
    stored = index.stored_versions(incoming).select(*EVENT_COLUMNS)
    upserts = materialize(
        dedup_events(incoming.union(stored)).subtract(stored), "gained-events"
    )
    superseded = stored.join(upserts, "event_id", "left_semi")

    # Look back one day to detect whether a user's first change continues an earlier session.
    lookback_date = F.date_sub(F.to_date(F.min("event_ts")), 1)
    affected_users, metrics = materialize_with_metrics(
        upserts.union(superseded).groupBy("user_id").agg(lookback_date.alias("eve")),
        "users",
        eve=F.min("eve"),
    )
    if metrics["eve"] is None:
        return read_fact(spark, path)
    recent_facts = table.read(
        [day for day in table.partitions() if day >= metrics["eve"].isoformat()]
    )
    old_facts = (
        lookup(recent_facts, affected_users, "user_id", "inner")
        .filter("event_date >= eve")
        .drop("eve")
    )
    old_facts = materialize(old_facts, "outdated-facts")

    session_counts = _SessionCounts(spark, table)
    first_sessions = old_facts.groupBy("user_id").agg(
        F.min("session_no").alias("first")
    )
    session_offsets = materialize(
        affected_users.join(first_sessions, "user_id", "left")
        .join(session_counts.current, "user_id", "left")
        .select(
            "user_id",
            F.coalesce(F.col("first") - 1, "sessions", F.lit(0)).alias("sessions"),
        ),
        "closed-sessions",
    )
    events = (
        old_facts.select(*EVENT_COLUMNS)
        .join(superseded, "event_id", "left_anti")
        .union(upserts)
    )
    new_facts = materialize(
        lookup(build_fact_rows(events, songs), session_offsets, "user_id")
        .withColumn("session_no", F.col("session_no") + F.col("sessions"))
        .select(*old_facts.columns),
        "renewed-facts",
    )
    index.add(upserts.select("event_id", event_date()))
    session_counts.prepare(
        session_offsets.union(new_facts.select("user_id", "session_no"))
    )
    table.apply(
        session_counts.next_batch, lambda: _compute_change(table, old_facts, new_facts)
    )
    return read_fact(spark, path)


class _SessionCounts:
    """Per-user session counts, stored to avoid scanning a returning user's history.

    Incremental loads alternate between two folders. A version takes effect when its batch commits.
    """

    _SCHEMA = "user_id bigint, sessions bigint"

    def __init__(self, spark: SparkSession, table: PartitionedTable):
        num_applied = sum(
            batch_id.startswith("extend-") for batch_id in table.applied.steps()
        )
        current_path, self._next = (
            f"{table.path}/_sessions/{n % 2}" for n in (num_applied, num_applied + 1)
        )
        self.next_batch = f"extend-{num_applied + 1:06}"
        if not num_applied:
            write_parquet(
                self._highest(table.read().select("user_id", "session_no")),
                current_path,
            )
        self.current = read_parquet(spark, current_path, self._SCHEMA)

    def prepare(self, session_numbers: DataFrame) -> None:
        """Stage the next version of the counts from the affected users' session numbers."""
        updates = self._highest(session_numbers)
        write_parquet(
            self.current.join(updates, "user_id", "left_anti").union(updates),
            self._next,
        )

    @staticmethod
    def _highest(session_numbers: DataFrame) -> DataFrame:
        return (
            session_numbers.toDF("user_id", "n")
            .groupBy("user_id")
            .agg(F.max("n").alias("sessions"))
        )


def _enrich_fact_rows(sessionized: DataFrame, songs: DataFrame) -> DataFrame:
    events = sessionized.select(*EVENT_COLUMNS, "session_no")
    joined = with_song(events, songs, "artist_id", "duration_sec")
    return enrich_events(joined).select(*StructType.fromDDL(FACT_SCHEMA).names)


def _compute_change(
    table: PartitionedTable, old_facts: DataFrame, new_facts: DataFrame
) -> PartitionChange:
    stale_keys = materialize(
        old_facts.subtract(new_facts).select("event_id", "event_date"), "changed-facts"
    )
    dates = table.partitions_of(stale_keys)
    unchanged = table.read(dates).join(stale_keys, "event_id", "left_anti")
    return PartitionChange(
        unchanged.unionByName(
            rebalance_for_write(new_facts.subtract(old_facts), "event_date")
        ),
        dates,
    )
