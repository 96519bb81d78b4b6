"""End-to-end streaming ETL from broker messages to the catalog, event and summary tables."""

from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.jobs.artist_days import ArtistDailySummary, Catalog
from listenlake.jobs.incremental import BatchEvents, EventStore
from listenlake.operators.entities import ARTIST, SONG, Entity
from listenlake.operators.history import get_valid_updates
from listenlake.session import run_concurrently
from listenlake.sources.workspace import scratch_scope
from listenlake.streaming import messages as decoding
from listenlake.streaming.jobs import MetadataTable
from listenlake.streaming.sinks import RunConfig, append_once, for_each_cached_batch

UPDATE_TOPICS = {SONG: decoding.SONG_METADATA, ARTIST: decoding.ARTIST_METADATA}


class LiveTables:
    """The ``songs``, ``artists``, ``events``, ``artist_days`` and ``rejects`` tables in one folder.

    The stream is stateless and has no watermark, so late data is never dropped. Events are
    deduplicated against the event store instead. Each table records the micro-batches it has
    applied. If the job fails between table writes, the micro-batch is replayed from the checkpoint
    and applied only to the remaining tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.catalog = {
            entity: MetadataTable(spark, entity, f"{folder}/{entity.plural}")
            for entity in UPDATE_TOPICS
        }
        self.events = EventStore(spark, f"{folder}/events")
        self.summary = ArtistDailySummary(spark, f"{folder}/artist_days", self.events)
        self.rejects_path = f"{folder}/rejects"

    def seed(self, entity: Entity, snapshot: DataFrame) -> None:
        """Load the initial snapshot of cleaned songs or artists. Repeated calls are no-ops."""
        if not (self.catalog[entity].is_seeded() or self.summary.table.is_new()):
            raise ValueError(
                f"events were already counted without a snapshot of {entity.plural}"
            )
        self.catalog[entity].seed(snapshot)

    def follow(self, messages: DataFrame, run: RunConfig) -> StreamingQuery:
        """Update all tables with each micro-batch from a stream containing all three topics."""
        return for_each_cached_batch(decoding.route_messages(messages), self.apply, run)

    @scratch_scope()
    def apply(self, batch: str, routed: DataFrame) -> None:
        """Apply routed messages exactly once. Retry a failed ``batch`` before applying another."""
        updates = {
            entity: get_valid_updates(decoding.topic_records(routed, topic), entity)
            for entity, topic in UPDATE_TOPICS.items()
        }
        writes = [
            partial(
                append_once, get_rejected_messages(routed), self.rejects_path, batch
            )
        ]
        writes += [
            partial(self.catalog[entity].upsert, batch, updates[entity])
            for entity in updates
        ]
        run_concurrently(routed.sparkSession, call, writes)

        songs, artists = (
            Catalog(self.catalog[entity].read(), updates[entity].select(entity.key))
            for entity in (SONG, ARTIST)
        )
        activity = decoding.topic_records(routed, decoding.USER_ACTIVITY)
        batch_events = BatchEvents(activity, self.events.index)
        self.summary.restate(batch, batch_events, songs, artists)
        received_date = F.coalesce(F.to_date(F.max("received_at")), F.current_date())
        self.events.merge(routed.agg(received_date).first()[0], batch_events, batch)


def get_rejected_messages(routed: DataFrame) -> DataFrame:
    """Return dead letters and records that fail validation, with ``reason`` and raw ``value``."""

    def get_records(topic: decoding.Topic) -> DataFrame:
        return decoding.topic_records(routed, topic, carry=decoding.REJECT_COLUMNS)

    checked_dfs = [
        routed,
        get_records(decoding.USER_ACTIVITY).withColumn(
            "reason", decoding.failed_validation_rules()
        ),
    ]
    for entity, topic in UPDATE_TOPICS.items():
        standardized = entity.standardize(get_records(topic))
        checked_dfs.append(
            standardized.withColumn("reason", entity.reject_reasons(standardized))
        )
    return reduce(DataFrame.union, map(decoding.rejects, checked_dfs)).filter(
        F.col("reason") != ""
    )
