"""Listening action types and aggregates shared by batch reports and streaming queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Actions a listener can perform on a song.
ACTIONS = ("play", "pause", "skip", "like")


def is_action(action: str) -> Column:
    """Return true for standardized events with the given action."""
    return F.col("action") == action


def action_counts(*actions: str) -> list[Column]:
    """Return one count per action, aliased to its plural. Defaults to all four actions."""
    return [
        F.count_if(is_action(action)).alias(f"{action}s")
        for action in actions or ACTIONS
    ]


def count_listeners() -> Column:
    """Return the exact count of distinct users."""
    return F.count_distinct("user_id").alias("listeners")


def seconds_played() -> Column:
    """Sum ``listened_sec`` for plays only, since other actions store a playback position in it."""
    total_seconds = F.sum(F.when(is_action("play"), F.col("listened_sec")))
    return F.coalesce(total_seconds, F.lit(0)).alias("seconds_played")


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of at most 16 KiB, with a standard error under 1%."""
    return F.hll_sketch_agg(column, 14)
