"""Streaming views that each transform raw activity into a single stream of finalized rows.

Each view can be appended directly to a sink with ``stream_to_parquet``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.columns import pushdown_barrier
from listenlake.operators.events import EVENT_COLUMNS, standardize_events
from listenlake.streaming import joins, windows
from listenlake.streaming.windows import ALLOWED_LATENESS


def live_events(
    raw: DataFrame, *actions: str, delay: str = ALLOWED_LATENESS
) -> DataFrame:
    """Return valid, watermarked, deduplicated events, optionally filtered to ``actions``.

    The watermark is computed before filtering, so it does not stall when one action is idle.
    """
    events = windows.stream_watermark(standardize_events(raw), delay)
    if actions:
        events = events.withColumn("action", pushdown_barrier("action")).filter(
            F.col("action").isin(*actions)
        )
    return windows.drop_redeliveries(events)


def unique_events(raw: DataFrame) -> DataFrame:
    """Deduplicate valid events by event id, no matter how late the duplicates arrive."""
    return windows.stream_dedup(standardize_events(raw).select(*EVENT_COLUMNS))


def recently_unique_events(raw: DataFrame) -> DataFrame:
    """Deduplicate valid events with bounded state. An id may expire an hour after arrival."""
    return windows.stream_dedup(standardize_events(raw), ALLOWED_LATENESS).select(
        *EVENT_COLUMNS
    )


def hourly_activity(raw: DataFrame) -> DataFrame:
    """Emit hourly counts per action as each window closes."""
    return windows.stream_window_activity(live_events(raw), "1 hour")


def hourly_deliveries(raw: DataFrame) -> DataFrame:
    """Emit hourly counts per action for all valid, on-time deliveries, including duplicates."""
    deliveries = windows.stream_watermark(standardize_events(raw))
    return windows.stream_window_activity(deliveries, "1 hour")


def hot_songs(raw: DataFrame, min_plays: int = 3) -> DataFrame:
    """Return songs with at least ``min_plays`` plays in a one-hour window sliding by 15 minutes."""
    events = live_events(raw, "play", "skip", "like")
    counts = windows.stream_window_activity(
        events, "1 hour", slide="15 minutes", by=["song_id"]
    )
    return counts.filter(F.col("plays") >= min_plays).drop("pauses")


def plays_with_likes(raw: DataFrame) -> DataFrame:
    """Join each user's plays and likes within the same 15-minute window."""
    return joins.stream_window_join(live_events(raw, "play"), live_events(raw, "like"))


def plays_with_skips(raw: DataFrame) -> DataFrame:
    """Join each play to the same user's skips in the following five minutes."""
    return joins.stream_interval_join(
        live_events(raw, "play"), live_events(raw, "skip")
    )


def unskipped_plays(raw: DataFrame) -> DataFrame:
    """Emit plays not skipped within 30 seconds, once the watermark rules out a matching skip."""
    return joins.stream_unskipped_plays(
        live_events(raw, "play"), live_events(raw, "skip")
    )


def daily_reach(raw: DataFrame) -> DataFrame:
    """Emit approximate distinct listener and song counts as each daily window closes."""
    return windows.stream_daily_reach(windows.stream_watermark(standardize_events(raw)))


VIEWS = {
    view.__name__: view
    for view in (
        unique_events,
        recently_unique_events,
        hourly_activity,
        hourly_deliveries,
        hot_songs,
        plays_with_likes,
        plays_with_skips,
        unskipped_plays,
        daily_reach,
    )
}
