"""Incrementally updated event and session tables that handle arbitrarily late data."""

import logging
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.columns import min_struct
from listenlake.functions.times import interval
from listenlake.operators.events import (
    EVENT_ATTRIBUTES,
    EVENT_COLUMNS,
    clean_activity,
    event_date,
)
from listenlake.operators.sessions import (
    SESSION_GAP,
    SLICE_KEYS,
    explode_session_slices,
    session_spans,
    with_time_slice,
)
from listenlake.sources.batch_tables import PartitionChange, PartitionedTable
from listenlake.sources.event_index import EventIndex
from listenlake.sources.files import (
    rebalance_for_write,
    list_partition_folders,
    read_parquet,
    write_partitions,
)
from listenlake.sources.journal import Journal
from listenlake.sources.storage import Location
from listenlake.sources.tables import EVENT_SCHEMA, SCHEMAS
from listenlake.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


def land_batches(raw: DataFrame, batch_date: Column, path: str) -> None:
    """Overwrite ``path`` with raw activity, one ``batch=<date>`` partition per batch."""
    write_partitions(raw.withColumn("batch", batch_date), path, "batch", "static")


class BatchEvents:
    """A batch's incoming events and their stored versions, each computed lazily and cached."""

    def __init__(self, raw: DataFrame, index: EventIndex):
        self._raw = raw
        self._index = index

    @cached_property
    def incoming(self) -> DataFrame:
        """The batch's events, deduplicated by event ID."""
        return materialize(
            clean_activity(self._raw).select("*", event_date()), "incoming"
        )

    @cached_property
    def stored(self) -> DataFrame:
        """The rows stored for these event IDs before the batch was merged."""
        return self._index.stored_versions(self.incoming)


class EventStore:
    """Deduplicated events partitioned by date, with the first and last batch that delivered each."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{EVENT_SCHEMA}, first_batch date, last_batch date, event_date date"
        self._spark = spark
        self.table = PartitionedTable(spark, path, schema, "event_date")
        self.index = EventIndex(spark, self.table)

    def read(self) -> DataFrame:
        """Read all stored events."""
        return self.table.read().select(
            *EVENT_COLUMNS, "event_date", "first_batch", "last_batch"
        )

    def catch_up(self, landing_path: str, at_most: int | None = None) -> list[date]:
        """Merge pending batches from the landing path, oldest first, and return their dates.

        A batch is identified by its date and its files, so one that has grown is merged again.
        """
        applied_ids = set(self.table.applied.steps())
        merged_dates = []
        for folder in list_partition_folders(self._spark, landing_path, "batch"):
            batch_date = date.fromisoformat(folder.removeprefix("batch="))
            path = f"{landing_path}/{folder}"
            batch_id = f"{batch_date}.{Location(self._spark, path).version()}"
            if batch_id not in applied_ids and len(merged_dates) != at_most:
                log.info("merging batch %s", batch_date)
                self.merge(
                    batch_date,
                    read_parquet(self._spark, path, SCHEMAS["user_activity"]),
                    batch_id,
                )
                merged_dates.append(batch_date)
        return merged_dates

    @scratch_scope()
    def merge(
        self,
        batch_date: date,
        raw: DataFrame | BatchEvents,
        batch_id: str | None = None,
    ) -> None:
        """Upsert raw activity, unless ``batch_id`` (default: the batch date) was already merged.

        New events are appended to their date partitions, however old. A partition is rewritten
        only if it already contains one of the batch's events, and its other rows are unchanged.
        """
        batch_events = (
            raw if isinstance(raw, BatchEvents) else BatchEvents(raw, self.index)
        )
        self.table.apply(
            batch_id or batch_date.isoformat(),
            lambda: self._merged(batch_date, batch_events),
        )

    def _merged(self, batch_date: date, batch_events: BatchEvents) -> PartitionChange:
        metadata_columns = {
            "first_batch": F.lit(batch_date),
            "last_batch": F.lit(batch_date),
        }
        incoming = batch_events.incoming.withColumns(metadata_columns)
        stored = batch_events.stored
        self.index.add(incoming)
        dates = self.table.partitions_of(stored)
        if not dates:
            return PartitionChange(rebalance_for_write(incoming, "event_date"))
        updates = (
            incoming.join(stored, "event_id", "left_semi")
            .unionByName(stored)
            .groupBy("event_id")
            .agg(
                min_struct(EVENT_ATTRIBUTES).alias("event"),
                F.min("first_batch").alias("first_batch"),
                F.max("last_batch").alias("last_batch"),
            )
            .select("*", "event.*")
            .select(*EVENT_COLUMNS, event_date(), *metadata_columns)
        )
        upserts = incoming.join(stored, "event_id", "left_anti").unionByName(updates)
        unchanged = self.table.read(dates).join(stored, "event_id", "left_anti")
        return PartitionChange(
            unchanged.unionByName(rebalance_for_write(upserts, "event_date")), dates
        )


class SessionStore:
    """Sessions partitioned by start date. Each batch recomputes only those near its events.

    The events are stored as well: an original event may arrive after its retry and supersede
    it, which can shorten, split or remove a session.
    """

    _SPAN = ("user_id", "session_start", "session_end", "event_count")
    _SCHEMA = (
        "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
        "event_count bigint, replaces bigint, status string, batch date, start_date date"
    )

    def __init__(self, spark: SparkSession, folder: str, gap: str = SESSION_GAP):
        self.events = EventStore(spark, f"{folder}/events")
        self.table = PartitionedTable(
            spark, f"{folder}/sessions", self._SCHEMA, "start_date"
        )
        self._gap = gap
        self._long_spans = Journal(spark, f"{folder}/sessions/_long_spans")

    def read(self) -> DataFrame:
        """Read all stored sessions."""
        return self.table.read().select(*self._SPAN)

    def read_changes(self, latest_batch: date) -> DataFrame:
        """Read all stored sessions with their change status for the latest batch.

        ``status`` is new, revised or unchanged; ``replaces`` counts the previously stored
        sessions whose time range overlaps this one's.
        """
        in_latest_batch = F.col("batch") == F.lit(latest_batch)
        return self.table.read().select(
            *self._SPAN,
            F.when(in_latest_batch, F.col("replaces")).otherwise(1).alias("replaces"),
            F.when(in_latest_batch, F.col("status"))
            .otherwise("unchanged")
            .alias("status"),
        )

    @scratch_scope()
    def apply(self, batch_date: date, raw: DataFrame) -> None:
        """Apply a batch of raw activity. A failed batch must be retried before any other."""
        self.table.recover()
        self.events.table.recover()
        incomplete_batches = set(self.table.applied.steps()) - set(
            self.events.table.applied.steps()
        )
        if incomplete_batches - {batch_date.isoformat()}:
            raise RuntimeError(
                f"batch {min(incomplete_batches)} was interrupted; apply it again first"
            )
        batch_events = BatchEvents(raw, self.events.index)
        if self.table.is_new():
            self.events.merge(batch_date, batch_events)
            self.table.apply(
                batch_date.isoformat(), lambda: self._from_scratch(batch_date)
            )
        else:
            # Update sessions first, because this compares the batch with the pre-merge events.
            self.table.apply(
                batch_date.isoformat(), lambda: self._repaired(batch_date, batch_events)
            )
            self.events.merge(batch_date, batch_events)

    def _stamped(self, sessions: DataFrame, batch_date: date) -> DataFrame:
        """Prepare sessions for writing and journal any spans that cover more than two dates."""
        metadata_columns = {
            "batch": F.lit(batch_date),
            "start_date": F.to_date("session_start"),
        }
        annotated = materialize(sessions.withColumns(metadata_columns), "sessions")
        spans = annotated.groupBy("start_date").agg(
            F.to_date(F.max("session_end")).alias("end_date")
        )
        for start, end in spans.filter(
            F.datediff("end_date", "start_date") > 1
        ).collect():
            self._long_spans.record(f"{start} {end}")
        return rebalance_for_write(annotated, "start_date")

    def _from_scratch(self, batch_date: date) -> PartitionChange:
        sessions = session_spans(self.events.read(), self._gap).select(
            *self._SPAN,
            F.lit(0).cast("long").alias("replaces"),
            F.lit("new").alias("status"),
        )
        return PartitionChange(self._stamped(sessions, batch_date))

    def _repaired(self, batch_date: date, batch_events: BatchEvents) -> PartitionChange:
        changes = materialize(self._event_changes(batch_events), "event-changes")
        outdated = materialize(self._sessions_near(changes), "outdated-sessions")
        rebuilt = self._stamped(
            self._compared(self._rebuilt(outdated, changes), outdated), batch_date
        )
        dates = self.table.partitions_of(outdated)
        unchanged = self.table.read(dates).join(
            outdated, ["user_id", "session_start"], "left_anti"
        )
        return PartitionChange(unchanged.unionByName(rebuilt), dates)

    @staticmethod
    def _event_changes(batch_events: BatchEvents) -> DataFrame:
        """Return the user and timestamp of each event insert (weight 1) or delete (weight -1)."""
        sort_key = F.struct("event_ts", "user_id")
        new, old = F.col("new"), F.col("old")

        def build_delta(event: Column, weight: int) -> Column:
            return F.struct(event["user_id"], event["event_ts"], F.lit(weight))

        return (
            batch_events.incoming.select("event_id", sort_key.alias("new"))
            .join(
                batch_events.stored.select("event_id", sort_key.alias("old")),
                "event_id",
                "left",
            )
            .filter(old.isNull() | (new < old))
            .select(F.inline(F.array(build_delta(new, 1), build_delta(old, -1))))
            .toDF("user_id", "event_ts", "weight")
            .dropna()
        )

    def _sessions_near(self, changes: DataFrame) -> DataFrame:
        """Find the stored sessions a change may affect, flagging those that may lose an event."""
        gap = interval(self._gap)
        neighboring_slices = F.sequence(F.col("slice") - gap, F.col("slice") + gap, gap)
        affected_slices = materialize(
            with_time_slice(changes, self._gap)
            .withColumn("slice", F.explode(neighboring_slices))
            .groupBy(*SLICE_KEYS)
            .agg((F.min("weight") < 0).alias("loses")),
            "reach",
        )
        return (
            explode_session_slices(
                self.table.read(self._start_dates_reaching(affected_slices)), self._gap
            )
            .join(affected_slices, SLICE_KEYS)
            .groupBy(*self._SPAN, "start_date")
            .agg(F.bool_or("loses").alias("loses"))
        )

    def _start_dates_reaching(self, slices: DataFrame) -> set[date]:
        """Return the possible start dates of stored sessions that overlap any of the slices."""
        days = self.table.partitions_of(
            slices.select(F.to_date("slice").alias("start_date"))
        )
        spans = [
            map(date.fromisoformat, span.split()) for span in self._long_spans.steps()
        ]
        long_span_starts = {
            start for start, end in spans if any(start <= day <= end for day in days)
        }
        return long_span_starts | {
            day - timedelta(lookback) for day in days for lookback in (0, 1)
        }

    def _rebuilt(self, outdated: DataFrame, changes: DataFrame) -> DataFrame:
        """Sessionize the outdated sessions together with the changes.

        Events are re-read only for sessions that may lose one. Any other session is represented
        by synthetic events one gap apart, the first of which carries its full event count.
        """
        timestamps = F.array_append(
            F.sequence("session_start", "session_end", interval(self._gap)),
            F.col("session_end"),
        )
        synthetic_events = (
            outdated.filter(~F.col("loses"))
            .select(
                "user_id",
                "event_count",
                F.posexplode(timestamps).alias("index", "event_ts"),
            )
            .select(
                "user_id", "event_ts", F.when(F.col("index") == 0, F.col("event_count"))
            )
        )
        slices_to_reload = explode_session_slices(outdated.filter("loses"), self._gap)
        stored = self.events.table.read(
            self.events.table.partitions_of(self._dates_of(outdated))
        )
        actual_events = (
            with_time_slice(stored, self._gap)
            .join(slices_to_reload, SLICE_KEYS, "left_semi")
            .select("user_id", "event_ts", F.lit(1).alias("weight"))
            .unionByName(changes)
            .groupBy("user_id", "event_ts")
            .agg(F.sum("weight").alias("weight"))
            .filter(F.col("weight") > 0)
        )
        return session_spans(
            actual_events.union(synthetic_events), self._gap, "weight"
        ).select(*self._SPAN)

    @staticmethod
    def _dates_of(outdated: DataFrame) -> DataFrame:
        days = F.sequence("start_date", F.to_date("session_end"))
        return outdated.filter("loses").select(F.explode(days).alias("event_date"))

    def _compared(self, rebuilt: DataFrame, outdated: DataFrame) -> DataFrame:
        span = F.struct("session_start", "session_end", "event_count")
        previous_spans = explode_session_slices(outdated, self._gap).select(
            *SLICE_KEYS, span.alias("earlier")
        )
        overlaps = (F.col("earlier.session_start") <= F.col("session_end")) & (
            F.col("earlier.session_end") >= F.col("session_start")
        )
        num_replaced = F.count_distinct(
            F.when(overlaps, F.col("earlier.session_start"))
        )
        status = F.when(num_replaced == 0, "new").when(
            F.bool_or(F.col("earlier") == span), "unchanged"
        )
        return (
            explode_session_slices(rebuilt, self._gap)
            .join(previous_spans, SLICE_KEYS, "left")
            .groupBy(*self._SPAN)
            .agg(
                num_replaced.alias("replaces"),
                status.otherwise("revised").alias("status"),
            )
        )
