"""Watermarks, deduplication and event-time aggregation of standardized events.

Watermarks require time-zone-aware timestamps, so ``event_ts`` has that type between
``stream_watermark`` and the operator that consumes it. Results are converted back to
``timestamp_ntz`` in UTC.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.measures import ACTIONS, action_counts, distinct_sketch
from listenlake.functions.times import interval, duration_to_micros, to_instant, to_utc
from listenlake.operators.joins import lookup
from listenlake.operators.sessions import (
    SESSION_GAP,
    SLICE_KEYS,
    explode_session_slices,
    with_time_slice,
)
from listenlake.operators.skew import (
    has_hot_key_metadata,
    hot_keys,
    drop_hot_key_metadata,
)

ALLOWED_LATENESS = "1 hour"

# Rows that match on these columns are duplicate deliveries of the same event.
DEDUP_COLUMNS = ["event_id", "event_ts", "user_id", "song_id", "action"]


def stream_watermark(events: DataFrame, delay: str = ALLOWED_LATENESS) -> DataFrame:
    """Add a watermark so downstream operators evict expired state and drop late rows."""
    return events.withColumn("event_ts", to_instant("event_ts")).withWatermark(
        "event_ts", delay
    )


def _deduplicate_by_keys(
    events: DataFrame, keys: list[str], within_watermark: bool = False
) -> DataFrame:
    """Deduplicate a stream on ``keys``.

    Streaming deduplication shuffles all duplicates of a row to one task, so a first pass
    deduplicates per input partition to limit skew. That doubles the state size. If hot key metadata
    is available for ``event_id``, as in a backfill, the pass runs only if there are hot keys.
    """

    def drop_duplicates(df: DataFrame, by: list[str]) -> DataFrame:
        if within_watermark:
            return df.dropDuplicatesWithinWatermark(by)
        return df.dropDuplicates(by)

    may_be_skewed = not has_hot_key_metadata(events, "event_id") or hot_keys(
        events, "event_id"
    )
    events = drop_hot_key_metadata(events, "event_id")
    if may_be_skewed:
        salted = events.withColumn("lane", F.spark_partition_id())
        events = drop_duplicates(salted, [*keys, "lane"]).drop("lane")
    return drop_duplicates(events, keys)


def drop_redeliveries(events: DataFrame) -> DataFrame:
    """Drop duplicate deliveries. If a watermark is set, state is evicted as it advances."""
    return _deduplicate_by_keys(events.select(*DEDUP_COLUMNS), DEDUP_COLUMNS)


def stream_dedup(events: DataFrame, delay: str | None = None) -> DataFrame:
    """Deduplicate a stream on ``event_id``.

    Without ``delay``, every id stays in state indefinitely. With it, state is bounded: an id is
    retained for at least ``delay`` after its ``received_at``, so later duplicates may be emitted.
    Because the watermark uses broker time, events are kept regardless of their event time. Rows
    must be in arrival order, to within ``delay``.
    """
    if delay is None:
        return _deduplicate_by_keys(events, ["event_id"])
    with_arrival = events.withColumn("arrival", to_instant("received_at"))
    watermarked = with_arrival.withWatermark("arrival", delay)
    return _deduplicate_by_keys(watermarked, ["event_id"], within_watermark=True).drop(
        "arrival"
    )


def stream_window_activity(
    events: DataFrame, size: str, slide: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count the actions of watermarked events per group and tumbling or sliding window."""
    window = F.window("event_ts", size, slide)
    if slide is None:
        grouped = events.groupBy(window, *by)
        start = "window.start"
        end = "window.end"
    else:
        # Each event creates several state rows, so keep the key small by using only window_time.
        windowed = events.withColumn("window", window).withColumn(
            "event_ts", F.window_time("window")
        )
        grouped = windowed.groupBy("event_ts", *by)
        micros = F.unix_micros("event_ts") + 1
        start = F.timestamp_micros(micros - duration_to_micros(size))
        end = F.timestamp_micros(micros)
    counts = grouped.agg(*action_counts())
    return counts.select(
        to_utc(start).alias("window_start"),
        to_utc(end).alias("window_end"),
        *counts.columns[1:],
    )


def stream_daily_reach(events: DataFrame) -> DataFrame:
    """Estimate distinct users and songs per UTC day, keeping two HLL sketches per open window."""
    return (
        events.groupBy(F.window("event_ts", "1 day"))
        .agg(
            F.hll_sketch_estimate(distinct_sketch("user_id")).alias(
                "listeners_estimate"
            ),
            F.hll_sketch_estimate(distinct_sketch("song_id")).alias("songs_estimate"),
        )
        .select(
            F.to_date(to_utc("window.start")).alias("event_date"),
            "listeners_estimate",
            "songs_estimate",
        )
    )


def stream_sessions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessionize watermarked events, emitting each closed session's start, end and action counts.

    Each session uses one state row, regardless of its length. Songs are not tracked in state;
    ``with_distinct_songs`` counts them from the stored events.
    """
    return (
        events.groupBy(F.session_window("event_ts", gap), "user_id")
        .agg(*action_counts())
        .select(
            "user_id",
            to_utc("session_window.start").alias("session_start"),
            (to_utc("session_window.end") - interval(gap)).alias("session_end"),
            *[f"{action}s" for action in ACTIONS],
        )
    )


def with_distinct_songs(
    sessions: DataFrame, events: DataFrame, gap: str = SESSION_GAP
) -> DataFrame:
    """Add a ``distinct_songs`` count to a batch of closed sessions, using the stored events."""
    songs = with_time_slice(events, gap).select(*SLICE_KEYS, "event_ts", "song_id")
    # Sort-merge join: both sides grow with the batch and are far larger in memory than on disk.
    slices = explode_session_slices(sessions, gap).hint("merge")
    return (
        lookup(songs, slices, SLICE_KEYS, "inner")
        .filter(F.col("event_ts").between(F.col("session_start"), F.col("session_end")))
        .groupBy(*sessions.columns)
        .agg(F.count_distinct("song_id").alias("distinct_songs"))
    )
