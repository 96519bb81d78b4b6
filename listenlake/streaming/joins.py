"""Stream-static and stream-stream joins for events.

Each stream-stream join has a time bucket in its join key, so a row is compared only with rows
close in time instead of all the state within the watermark. A live micro-batch spans few time
buckets, though, so hot users can still cause skew. Their plays are therefore also salted, and
their reactions (likes and skips) are replicated to every salt bucket.
"""

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions.measures import is_action
from listenlake.functions.numbers import capped_ratio, integer_divide
from listenlake.functions.times import (
    MICROS_PER_MILLI,
    interval,
    duration_to_micros,
    to_utc,
)
from listenlake.operators.dimensions import with_song, with_user
from listenlake.operators.skew import hot_keys, note_hot_keys, drop_hot_key_metadata
from listenlake.sources.storage import Location

HOT_USER_SALT_BUCKETS = 32

# A user has few nearby events for one song, so a time bucket can span this many join intervals.
INTERVALS_PER_SONG_BUCKET = 10


def stream_enrich(events: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich streaming events with song and user attributes and a completion ratio.

    Both dimensions are re-read in every micro-batch, so they should be materialized tables. The
    join is stateless, so adaptive query execution can handle skew from hot songs as in a batch job.
    """
    song_columns = ["artist_id", "genre", "length_category"]
    user_columns = ["user_segment", "user_country"]
    return (
        with_song(events, songs, *song_columns, "duration_sec")
        .transform(with_user, users, *user_columns)
        .select(
            "event_id",
            "event_ts",
            "user_id",
            "song_id",
            "action",
            *song_columns,
            *user_columns,
            capped_ratio("listened_sec", "duration_sec").alias("completion"),
        )
    )


def with_hot_users(
    events: DataFrame, user_ids: Collection[int], checkpoint: str
) -> DataFrame:
    """Mark ``user_ids`` as hot keys to be salted in stream-stream joins.

    Reactions in the state store exist only in the salt buckets assigned when they arrived. The
    first run therefore pins the hot users for ``checkpoint``, and changing them raises an error.
    """
    hot_users = sorted(set(user_ids))
    users_file = Location(events.sparkSession, f"{checkpoint}/busy_users.json")
    if not (users_file.exists() and users_file.read_text()):
        users_file.write_text(json.dumps(hot_users))
    if (pinned_users := json.loads(users_file.read_text())) != hot_users:
        raise ValueError(
            f"{checkpoint} was started with the busy users {pinned_users}, not {hot_users}"
        )
    return note_hot_keys(events, "user_id", hot_users) if hot_users else events


def _salt_buckets(action: str, hot_users: Collection[int]) -> Column:
    """Assign a play to one salt bucket, or replicate a reaction to all of its user's buckets."""
    if not hot_users:
        return F.lit(0)
    num_buckets = F.when(
        F.col("user_id").isin(*hot_users), HOT_USER_SALT_BUCKETS
    ).otherwise(1)
    if action == "play":
        return F.pmod(F.hash("event_id"), num_buckets)
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))


def _prepare_join_side(
    events: DataFrame, action: str, time_bucket: Column, hot_users: Collection[int]
) -> DataFrame:
    """Filter to ``action``, add the salt and time bucket, and prefix columns with the action."""
    action_events = drop_hot_key_metadata(events, "user_id").filter(is_action(action))
    return action_events.withColumn(
        f"{action}_lane", _salt_buckets(action, hot_users)
    ).select(
        f"{action}_lane",
        F.col("user_id").alias(f"{action}_user_id"),
        F.col("song_id").alias(f"{action}_song_id"),
        F.col("event_id").alias(f"{action}_event_id"),
        F.col("event_ts").alias(f"{action}_ts"),
        time_bucket.alias(f"{action}_piece"),
    )


def _columns_match(column: str, reaction: str) -> Column:
    return F.col(f"play_{column}") == F.col(f"{reaction}_{column}")


def _join_condition(reaction: str) -> Column:
    return (
        _columns_match("user_id", reaction)
        & _columns_match("piece", reaction)
        & _columns_match("lane", reaction)
    )


def _pair_columns(reaction: str) -> list[Column]:
    return [
        F.col("play_event_id"),
        to_utc("play_ts").alias("play_ts"),
        F.col(f"{reaction}_event_id"),
        to_utc(f"{reaction}_ts").alias(f"{reaction}_ts"),
        _columns_match("song_id", reaction).alias("same_song"),
    ]


def stream_window_join(
    plays: DataFrame, likes: DataFrame, size: str = "15 minutes"
) -> DataFrame:
    """Join watermarked plays and likes on user and tumbling window."""

    def prepare_side(events: DataFrame, action: str) -> DataFrame:
        # Use the window's last instant as the event time for state eviction. It is stored three
        # times per row and takes a quarter of the space of the window struct.
        windowed = _prepare_join_side(
            events, action, F.window("event_ts", size), hot_keys(plays, "user_id")
        )
        with_window_time = windowed.withColumn(
            f"{action}_piece", F.window_time(f"{action}_piece")
        )
        return with_window_time.withMetadata(f"{action}_ts", {})

    window_start = F.timestamp_micros(
        F.unix_micros("play_piece") + 1 - duration_to_micros(size)
    )
    return (
        prepare_side(plays, "play")
        .join(prepare_side(likes, "like"), _join_condition("like"))
        .select(
            F.col("play_user_id").alias("user_id"),
            to_utc(window_start).alias("window_start"),
            *_pair_columns("like"),
        )
    )


def _join_plays_to_skips(
    plays: DataFrame,
    skips: DataFrame,
    within: str,
    condition: Column,
    how: str,
    intervals_per_bucket: int = 1,
) -> DataFrame:
    """Join plays to the same user's skips up to ``within`` later.

    Each time bucket spans ``intervals_per_bucket`` times ``within``. A skip is assigned to its own
    bucket, and replicated to the previous one only if it is early enough to match a play there.
    """
    event_micros = F.unix_micros("event_ts")
    interval_micros = duration_to_micros(within)
    bucket_micros = intervals_per_bucket * interval_micros
    bucket_start = event_micros - F.pmod(event_micros, bucket_micros)
    overlaps_previous = event_micros - interval_micros < bucket_start
    skip_buckets = F.when(
        overlaps_previous, F.array(bucket_start - bucket_micros, bucket_start)
    ).otherwise(F.array(bucket_start))
    in_interval = F.col("skip_ts").between(
        F.col("play_ts"), F.col("play_ts") + interval(within)
    )
    hot_users = hot_keys(plays, "user_id")
    return _prepare_join_side(plays, "play", bucket_start, hot_users).join(
        _prepare_join_side(skips, "skip", F.explode(skip_buckets), hot_users),
        _join_condition("skip") & in_interval & condition,
        how,
    )


def stream_interval_join(
    plays: DataFrame, skips: DataFrame, within: str = "5 minutes"
) -> DataFrame:
    """Join each play to the same user's skips strictly after it and at most ``within`` later."""
    delay_micros = F.unix_micros("skip_ts") - F.unix_micros("play_ts")
    is_after_play = F.col("skip_ts") > F.col("play_ts")
    return _join_plays_to_skips(plays, skips, within, is_after_play, "inner").select(
        F.col("play_user_id").alias("user_id"),
        *_pair_columns("skip"),
        integer_divide(delay_micros, MICROS_PER_MILLI).alias("delay_ms"),
    )


def stream_unskipped_plays(
    plays: DataFrame, skips: DataFrame, within: str = "30 seconds"
) -> DataFrame:
    """Emit each play once the watermark confirms no skip of its song up to ``within`` later."""
    same_song = _columns_match("song_id", "skip")
    return (
        _join_plays_to_skips(
            plays, skips, within, same_song, "left", INTERVALS_PER_SONG_BUCKET
        )
        .filter(F.col("skip_ts").isNull())
        .select(
            F.col("play_event_id").alias("event_id"),
            to_utc("play_ts").alias("event_ts"),
            F.col("play_user_id").alias("user_id"),
            F.col("play_song_id").alias("song_id"),
        )
    )
