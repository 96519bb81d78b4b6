"""Play outcomes (pauses, skips and likes) and song transitions within a session.

Both are computed per bucket (the ``lane`` column; see ``sessions``). For a hot user, only the rows
at bucket boundaries then go through a per-session window, so the work stays spread across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.measures import is_action, count_listeners
from listenlake.functions.numbers import integer_divide
from listenlake.functions.times import MICROS_PER_MILLI, micros_between
from listenlake.operators.events import filter_plays
from listenlake.operators.joins import with_group_total
from listenlake.operators.sessions import (
    BUCKET_KEYS,
    SESSION_GAP,
    sessionize_in_buckets,
    bucket_window,
    cumulative_window,
)
from listenlake.operators.skew import hot_keys
from listenlake.sources.workspace import materialize

# Columns identifying the play a row is attributed to, mapped to their source columns on that play.
_PLAY_COLUMN_MAP = {"play_id": "event_id", "play_ts": "event_ts"}


def play_outcomes(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Return one row per play with its pause count, skipped and liked flags, and skip time.

    A pause, skip or like is attributed to the latest earlier play of the same song in its session.
    """
    hot_users = hot_keys(events, "user_id")
    outcomes = _play_outcomes_per_bucket(sessionize_in_buckets(events, hot_users, gap))
    if hot_users:
        outcomes = _merge_outcomes_across_buckets(outcomes)
    return outcomes.filter(F.col("play_id").isNotNull()).select(
        F.col("play_id").alias("event_id"),
        F.col("play_ts").alias("event_ts"),
        "user_id",
        "song_id",
        "pauses",
        F.col("skip_ts").isNotNull().alias("skipped"),
        "liked",
        "skip_ts",
        integer_divide(micros_between("play_ts", "skip_ts"), MICROS_PER_MILLI).alias(
            "skip_after_ms"
        ),
    )


def _play_outcomes_per_bucket(events: DataFrame) -> DataFrame:
    """Aggregate reactions to one row per play within each bucket.

    Reactions that precede a song's first play go into an extra row with a null ``play_id``.
    """
    keys = [*BUCKET_KEYS, "session_no", "song_id"]
    song_window = Window.partitionBy(*keys).orderBy("event_ts", "event_id")
    play_columns = {
        name: F.last(F.when(is_action("play"), F.col(source)), True).over(
            cumulative_window(song_window)
        )
        for name, source in _PLAY_COLUMN_MAP.items()
    }
    return (
        events.withColumns(
            {**play_columns, "ends_lane": F.lead("event_id").over(song_window).isNull()}
        )
        .groupBy(*keys, *_PLAY_COLUMN_MAP)
        .agg(
            F.count_if(is_action("pause")).alias("pauses"),
            F.bool_or(is_action("like")).alias("liked"),
            F.min(F.when(is_action("skip"), F.col("event_ts"))).alias("skip_ts"),
            F.bool_or("ends_lane").alias("ends_lane"),
        )
    )


def _merge_outcomes_across_buckets(outcomes: DataFrame) -> DataFrame:
    """Attribute a bucket's leading reactions to the song's last play in an earlier bucket."""
    # Plays in the interior of a bucket are already final, so they get a separate window partition.
    interior_bucket = F.when(
        F.col("play_id").isNotNull() & ~F.col("ends_lane"), F.col("lane")
    )
    keys = ["user_id", "session_no", "song_id", "interior"]
    boundary_window = Window.partitionBy(*keys).orderBy(
        "lane", F.asc_nulls_first("play_ts"), "play_id"
    )
    return (
        outcomes.withColumn("interior", interior_bucket)
        .withColumns(
            {
                name: F.last(name, True).over(cumulative_window(boundary_window))
                for name in _PLAY_COLUMN_MAP
            }
        )
        .groupBy(*keys, *_PLAY_COLUMN_MAP)
        .agg(
            F.sum("pauses").alias("pauses"),
            F.bool_or("liked").alias("liked"),
            F.min("skip_ts").alias("skip_ts"),
        )
    )


def song_changes(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Return one row per play that follows a play of another song in the same session."""
    return _steps(events, gap).filter(_is_song_change())


def _is_song_change() -> Column:
    return F.col("from_song_id") != F.col("to_song_id")


def _steps(events: DataFrame, gap: str) -> DataFrame:
    """Pair consecutive plays in each session; the first play has a null ``from_song_id``."""
    hot_users = hot_keys(events, "user_id")
    same_session = F.lag("session_no").over(bucket_window()) == F.col("session_no")
    plays = filter_plays(sessionize_in_buckets(events, hot_users, gap))
    transitions = plays.select(
        "user_id",
        F.when(same_session, F.lag("song_id").over(bucket_window())).alias(
            "from_song_id"
        ),
        F.col("song_id").alias("to_song_id"),
    )
    if not hot_users:
        return transitions
    return transitions.unionByName(
        _cross_bucket_transitions(plays.filter("lane IS NOT NULL"))
    )


def _cross_bucket_transitions(plays: DataFrame) -> DataFrame:
    play = F.struct("event_ts", "event_id", "song_id")
    session_window = Window.partitionBy("user_id", "session_no").orderBy("lane")
    return (
        plays.groupBy(*BUCKET_KEYS, "session_no")
        .agg(F.min(play).alias("first"), F.max(play).alias("last"))
        .select(
            "user_id",
            F.lag("last.song_id").over(session_window).alias("from_song_id"),
            F.col("first.song_id").alias("to_song_id"),
        )
    )


def song_transitions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Return the count, number of listeners and probability of each song-to-song transition."""
    pairs = song_changes(events, gap).groupBy("from_song_id", "to_song_id")
    transition_counts = pairs.agg(F.count("*").alias("transitions"), count_listeners())
    return _with_probability(materialize(transition_counts, "transitions"))


def transition_graph(
    events: DataFrame, gap: str = SESSION_GAP
) -> tuple[DataFrame, DataFrame]:
    """Return the played songs (with duplicates) and their transitions, computed in one pass."""
    pairs = _steps(events, gap).groupBy("from_song_id", "to_song_id")
    transition_counts = materialize(
        pairs.agg(F.count("*").alias("transitions")), "transitions"
    )
    played_songs = transition_counts.select(F.col("to_song_id").alias("song_id"))
    return played_songs, _with_probability(transition_counts.filter(_is_song_change()))


def _with_probability(transition_counts: DataFrame) -> DataFrame:
    totals = with_group_total(
        transition_counts, ["from_song_id"], "transitions", "leaving"
    )
    return totals.withColumn(
        "probability", F.col("transitions") / F.col("leaving")
    ).drop("leaving")
