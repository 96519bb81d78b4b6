"""Daily activity per artist, recomputed incrementally for late events and catalog updates.

Distinct listener counts are not additive, so each affected group is recomputed from its events.
An auxiliary *credits* table records the artist each song was attributed to on each date. It
identifies a reassigned song's old and new groups, as well as the songs in each group, so only
events in the affected groups are reaggregated.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.jobs.incremental import BatchEvents, EventStore
from listenlake.operators.dimensions import with_song
from listenlake.operators.events import dedup_events
from listenlake.operators.joins import lookup
from listenlake.reports.activity import daily_activity
from listenlake.sources.batch_tables import PartitionChange, PartitionedTable
from listenlake.sources.files import rebalance_for_write
from listenlake.sources.workspace import materialize

ARTIST_DAY_KEYS = ["artist_id", "event_date"]
SONG_DAY_KEYS = ["song_id", "event_date"]
ARTIST_LABEL_COLUMNS = ["artist_name", "artist_country"]

# Sentinel join key for the artist of unknown songs. Cleaned songs always have higher artist ids.
UNKNOWN_ARTIST_ID = 0


class Catalog(NamedTuple):
    """The ``current`` songs or artists, and the keys ``updated`` by a batch."""

    current: DataFrame
    updated: DataFrame

    def news(self) -> DataFrame:
        """Return current rows for the updated keys, materialized for accurate join size stats."""
        return materialize(
            self.current.join(self.updated, self.updated.columns, "semi"), "news"
        )


class ArtistDailySummary:
    """Daily aggregates of an ``EventStore``, grouped by each song's current artist."""

    _COUNTS = ["plays", "pauses", "skips", "likes", "listeners", "seconds_played"]
    _SCHEMA = (
        "artist_id bigint, artist_name string, artist_country string, plays bigint, "
        "pauses bigint, skips bigint, likes bigint, listeners bigint, seconds_played bigint, "
        "event_date date"
    )
    _CREDITS = "song_id bigint, artist_id bigint, event_date date"

    def __init__(self, spark: SparkSession, path: str, events: EventStore):
        self.table = PartitionedTable(spark, path, self._SCHEMA, "event_date")
        self._credits = PartitionedTable(
            spark, f"{path}/_credits", self._CREDITS, "event_date"
        )
        self._events = events.table

    def read(self) -> DataFrame:
        """Return one row per date and artist with events. Unknown songs have a null artist."""
        return self.table.read().select(
            "event_date", "artist_id", *ARTIST_LABEL_COLUMNS, *self._COUNTS
        )

    def restate(
        self, batch_id: str, batch_events: BatchEvents, songs: Catalog, artists: Catalog
    ) -> None:
        """Apply a batch idempotently. Call before the event merge discards superseded events."""
        for table in (self._events, self.table, self._credits):
            table.recover()
        if batch_id in self._credits.applied:
            return
        changed_credits = materialize(
            self._changed_credits(batch_events, songs), "changed-credits"
        )
        dates = self._credits.partitions_of(changed_credits)
        unchanged_credits = lookup(
            self._credits.read(dates), changed_credits, SONG_DAY_KEYS, "left_anti"
        )
        credits = unchanged_credits.unionByName(changed_credits.drop("former_id"))
        affected_artist_id = F.explode(F.array("artist_id", "former_id")).alias(
            "artist_id"
        )
        stale_keys = changed_credits.select(affected_artist_id, "event_date").distinct()

        def recompute_partitions() -> PartitionChange:
            affected_songs = materialize(
                lookup(credits, stale_keys, ARTIST_DAY_KEYS, "left_semi"), "stale-songs"
            )
            events = lookup(
                self._events_after(batch_events, dates),
                affected_songs,
                SONG_DAY_KEYS,
                "inner",
            )
            dates_to_rewrite = [*{*dates, *self._mislabelled_dates(artists)}]
            existing_df = (
                self.table.read(dates_to_rewrite)
                .drop(*ARTIST_LABEL_COLUMNS)
                .fillna({"artist_id": UNKNOWN_ARTIST_ID})
            )
            unchanged_df = lookup(existing_df, stale_keys, ARTIST_DAY_KEYS, "left_anti")
            summary_df = unchanged_df.unionByName(daily_activity(events, ["artist_id"]))
            artist_id = F.nullif("artist_id", F.lit(UNKNOWN_ARTIST_ID)).alias(
                "artist_id"
            )
            enriched_df = lookup(
                summary_df, _select_artist_labels(artists.current), "artist_id"
            ).select("event_date", artist_id, *ARTIST_LABEL_COLUMNS, *self._COUNTS)
            return PartitionChange(
                rebalance_for_write(enriched_df, "event_date"), dates_to_rewrite
            )

        self.table.apply(batch_id, recompute_partitions)
        self._credits.apply(
            batch_id,
            lambda: PartitionChange(rebalance_for_write(credits, "event_date"), dates),
        )

    def _changed_credits(self, batch_events: BatchEvents, songs: Catalog) -> DataFrame:
        """Return one row per song and date whose events or artist changed, with ``former_id``."""
        song_days = batch_events.incoming.select(SONG_DAY_KEYS).union(
            batch_events.stored.select(SONG_DAY_KEYS)
        )
        batch_credits = (
            with_song(song_days.distinct(), songs.current, "artist_id")
            .fillna({"artist_id": UNKNOWN_ARTIST_ID})
            .withColumn("former_id", F.col("artist_id"))
        )
        if self._credits.is_new():
            return batch_credits
        previous_credits = self._credits.read().withColumnRenamed(
            "artist_id", "former_id"
        )
        is_reassigned = F.col("artist_id") != F.col("former_id")
        reassigned_credits = with_song(
            previous_credits, songs.news(), "artist_id", how="inner"
        ).filter(is_reassigned)
        return (
            batch_credits.unionByName(reassigned_credits)
            .groupBy(*SONG_DAY_KEYS, "artist_id")
            .agg(F.max_by("former_id", is_reassigned).alias("former_id"))
        )

    def _events_after(self, batch_events: BatchEvents, dates: list) -> DataFrame:
        """Return the events these date partitions will contain after the batch is merged."""
        if self._events.is_new():
            return batch_events.incoming
        columns = batch_events.incoming.columns
        unaffected_events = self._events.read(dates).join(
            batch_events.stored, "event_id", "left_anti"
        )
        deduped_events = dedup_events(
            batch_events.incoming.union(batch_events.stored.select(columns))
        )
        return unaffected_events.select(columns).union(deduped_events)

    def _mislabelled_dates(self, artists: Catalog) -> list:
        if self.table.is_new():
            return []
        stored_labels = self.table.read().select(
            *ARTIST_DAY_KEYS, F.struct(ARTIST_LABEL_COLUMNS).alias("shown")
        )
        joined_df = lookup(
            stored_labels, _select_artist_labels(artists.news()), "artist_id", "inner"
        )
        return self.table.partitions_of(
            joined_df.filter(F.col("shown") != F.struct(ARTIST_LABEL_COLUMNS))
        )


def _select_artist_labels(artists: DataFrame) -> DataFrame:
    return artists.select("artist_id", "artist_name", "country").toDF(
        "artist_id", *ARTIST_LABEL_COLUMNS
    )
