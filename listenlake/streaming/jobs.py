"""Streaming jobs that need more than one transformation and one sink."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.measures import ACTIONS, action_counts, is_action
from listenlake.functions.times import to_utc
from listenlake.operators.entities import Entity
from listenlake.operators.events import event_date
from listenlake.operators.history import (
    build_initial_versions,
    latest_versions,
    get_valid_updates,
)
from listenlake.operators.sessions import SESSION_GAP
from listenlake.sources.batch_tables import (
    PartitionChange,
    KeyedTable,
    PartitionedTable,
)
from listenlake.sources.files import rebalance_for_write
from listenlake.streaming import messages as decoding
from listenlake.streaming.sinks import (
    RunConfig,
    append_once,
    fan_out,
    for_each_batch,
    for_each_materialized_batch,
)
from listenlake.streaming.views import live_events
from listenlake.streaming.windows import (
    ALLOWED_LATENESS,
    drop_redeliveries,
    stream_sessions,
    with_distinct_songs,
)


def ingest_activity(messages: DataFrame, folder: str, run: RunConfig) -> StreamingQuery:
    """Append valid events to ``<folder>/events``, and other activity messages to ``rejects``."""
    outputs = {
        f"{folder}/events": decoding.valid_events,
        f"{folder}/rejects": decoding.rejects,
    }
    return fan_out(decoding.validate_activity(messages), outputs, run)


def route_topics(messages: DataFrame, folder: str, run: RunConfig) -> StreamingQuery:
    """Append each message to ``<folder>/<topic>`` as a typed record, or to ``dead_letter``."""
    outputs = {
        f"{folder}/{topic.name}": partial(decoding.topic_records, topic=topic)
        for topic in decoding.TOPICS
    }
    outputs[f"{folder}/{decoding.DEAD_LETTER}"] = decoding.rejects
    return fan_out(decoding.route_messages(messages), outputs, run)


def summarize_sessions(
    raw: DataFrame,
    path: str,
    run: RunConfig,
    gap: str = SESSION_GAP,
    delay: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Sessionize a raw activity stream and append a summary of each session as it closes.

    Each micro-batch contains both accepted events and closed sessions. The events are written to a
    date-partitioned table at ``<path>/_events``, which is used to count distinct songs per session.
    The count is therefore exact for any session size and covers the same events as the session.
    """
    events = live_events(raw, delay=delay)
    sessions = stream_sessions(events, gap)
    accepted_events = events.select(
        "user_id", "song_id", to_utc("event_ts").alias("event_ts")
    )
    schema = "user_id bigint, song_id bigint, event_ts timestamp_ntz, event_date date"

    def process_batch(batch: str, batch_df: DataFrame) -> None:
        table = PartitionedTable(
            batch_df.sparkSession, f"{path}/_events", schema, "event_date"
        )
        new_events = batch_df.dropna(subset="event_ts").select(
            *accepted_events.columns, event_date()
        )
        table.apply(
            batch,
            lambda: PartitionChange(rebalance_for_write(new_events, "event_date")),
        )
        closed_sessions = batch_df.dropna(subset="session_start").select(
            *sessions.columns
        )
        dates = F.sequence(F.to_date("session_start"), F.to_date("session_end"))
        stored_events = table.read(
            table.partitions_of(
                closed_sessions.select(F.explode(dates).alias("event_date"))
            )
        )
        candidate_events = stored_events.filter(
            F.col("event_ts") >= closed_sessions.agg(F.min("session_start")).scalar()
        )
        append_once(
            with_distinct_songs(closed_sessions, candidate_events, gap), path, batch
        )

    sessions_and_events = sessions.unionByName(
        accepted_events, allowMissingColumns=True
    )
    return for_each_materialized_batch(sessions_and_events, process_batch, run)


class MetadataTable:
    """The current songs or artists, maintained from a stream of full-row updates."""

    def __init__(self, spark: SparkSession, entity: Entity, path: str):
        schema = f"{entity.schema}, updated_at timestamp_ntz"
        self._entity = entity
        self._table = KeyedTable(
            spark, path, schema, partial(latest_versions, entity=entity)
        )

    def read(self) -> DataFrame:
        """Return one row per key. ``updated_at`` is null for rows that come from the snapshot."""
        return self._table.read()

    def seed(self, snapshot: DataFrame) -> None:
        """Load a cleaned snapshot exactly once. Updates always take precedence over it."""
        self._table.upsert("snapshot", build_initial_versions(snapshot, self._entity))

    def is_seeded(self) -> bool:
        """Return whether a snapshot has been loaded."""
        return "snapshot" in self._table.applied

    def upsert(self, batch: str, valid_updates: DataFrame) -> bool:
        """Upsert cleaned, validated updates. Return False if ``batch`` was already applied."""
        return self._table.upsert(batch, valid_updates)

    def follow(self, updates: DataFrame, run: RunConfig) -> StreamingQuery:
        """Upsert each micro-batch, keeping the latest version regardless of arrival order."""
        return for_each_batch(
            get_valid_updates(updates, self._entity), self.upsert, run
        )


def stream_metadata(
    messages: DataFrame, entity: Entity, path: str, run: RunConfig
) -> StreamingQuery:
    """Decode raw broker messages and upsert them into the song or artist table at ``path``."""
    topic = {topic.name: topic for topic in decoding.TOPICS}[entity.update_table]
    table = MetadataTable(messages.sparkSession, entity, path)
    return table.follow(decoding.decode_topic(messages, topic), run)


class UserStateTable:
    """Each user's running totals and last played song. Late events are always counted."""

    _COUNTS = [f"{action}s" for action in ACTIONS]
    _SCHEMA = (
        "user_id bigint, plays bigint, pauses bigint, skips bigint, likes bigint, "
        "first_seen timestamp_ntz, last_seen timestamp_ntz, "
        "last_play struct<event_ts: timestamp_ntz, event_id: bigint, song_id: bigint>"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self._SCHEMA, self._combined)

    def read(self) -> DataFrame:
        """Return one row for each user with at least one event."""
        stored = self._table.read()
        return stored.withColumn("last_song_id", F.col("last_play.song_id")).drop(
            "last_play"
        )

    def follow(self, events: DataFrame, run: RunConfig) -> StreamingQuery:
        """Deduplicate a stream of standardized events and add each micro-batch to the totals."""
        return for_each_batch(drop_redeliveries(events), self.add, run)

    def add(self, batch: str, events: DataFrame) -> bool:
        """Add new events to each user's totals. Return False if ``batch`` was already applied."""
        play = F.when(is_action("play"), F.struct("event_ts", "event_id", "song_id"))
        totals = events.groupBy("user_id").agg(
            *action_counts(),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
            F.max(play).alias("last_play"),
        )
        return self._table.upsert(batch, totals)

    def _combined(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy("user_id").agg(
            *[F.sum(name).alias(name) for name in self._COUNTS],
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("last_play").alias("last_play"),
        )
