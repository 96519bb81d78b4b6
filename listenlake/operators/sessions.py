"""Sessionization: grouping a user's events into sessions separated by an inactivity gap.

Time is divided into *slices*, tumbling windows as long as the gap, so all of a user's events in one
slice belong to one session. Sessions can then be derived from one aggregate row per user and slice
(at most 48 a day with the default gap), without sorting the events.

Operations that need ordered events sort them per *bucket* (the ``lane`` column). A typical user has
one bucket. A hot user, such as a bot or a shared login, is split into blocks of similar row count,
with one bucket per block and slice. This spreads even a burst at a single timestamp across many
tasks. One aggregate row per bucket determines which session the bucket belongs to.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from listenlake.functions.measures import action_counts, seconds_played
from listenlake.functions.times import tumbling_window_start, interval
from listenlake.operators.events import filter_plays
from listenlake.operators.running import with_hot_key_blocks
from listenlake.operators.sizing import repartition_by_size
from listenlake.operators.skew import hot_keys, drop_hot_key_metadata

SESSION_GAP = "30 minutes"
SLICE_KEYS = ["user_id", "slice"]
BUCKET_KEYS = ["user_id", "lane"]


def with_time_slice(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Add ``slice``, the start of the time slice that contains the event."""
    return events.withColumn("slice", tumbling_window_start("event_ts", gap))


def bucket_window() -> WindowSpec:
    """Return a window partitioned by bucket and ordered by event time, then id."""
    return Window.partitionBy(*BUCKET_KEYS).orderBy("event_ts", "event_id")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _chunk_window(chunk_col: str) -> WindowSpec:
    return Window.partitionBy("user_id").orderBy(chunk_col)


def _is_session_start(
    start_col: str, end_col: str, window: WindowSpec, gap: str
) -> Column:
    return F.coalesce(
        F.col(start_col) > F.lag(end_col).over(window) + interval(gap), F.lit(True)
    )


def _value_at_session_start(value_col: str, window: WindowSpec) -> Column:
    """Return ``value_col`` from the first row of the current session."""
    start_value = F.when(F.col("opens_session"), F.col(value_col))
    return F.last(start_value, ignorenulls=True).over(cumulative_window(window))


def session_slices(
    events: DataFrame, gap: str = SESSION_GAP, *measures: Column
) -> DataFrame:
    """Return ``first_ts``, ``last_ts``, the measures and ``session_no`` per user and slice."""
    return _sessionize_chunks(with_time_slice(events, gap), "slice", gap, *measures)


def _sessionize_chunks(
    events: DataFrame, chunk_col: str, gap: str, *measures: Column
) -> DataFrame:
    """Aggregate events per user and chunk, and assign session numbers.

    ``chunk_col`` must split a user's events in time order, at least as finely as slices do.
    """
    window = _chunk_window(chunk_col)
    return (
        events.groupBy("user_id", chunk_col)
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            *measures,
        )
        .withColumn(
            "opens_session", _is_session_start("first_ts", "last_ts", window, gap)
        )
        .withColumn(
            "session_no", F.count_if("opens_session").over(cumulative_window(window))
        )
    )


def _with_bucket(events: DataFrame, hot_users: Sequence[int], gap: str) -> DataFrame:
    if not hot_users:
        return events.withColumn("lane", F.lit(None))
    blocks = with_hot_key_blocks(events, "user_id", hot_users, ["event_ts", "event_id"])
    block = F.col("_hot_block")
    bucket = F.struct(
        block.alias("block"), tumbling_window_start("event_ts", gap).alias("slice")
    )
    return blocks.withColumn("lane", F.when(block.isNotNull(), bucket)).drop(
        "_hot_block"
    )


def sessionize_in_buckets(
    events: DataFrame, hot_users: Sequence[int], gap: str = SESSION_GAP
) -> DataFrame:
    """Add ``lane``, ``session_no``, ``session_start``, ``event_no`` and ``session_key``.

    ``lane`` is the bucket; it sorts in event order for ``hot_users`` and is null for other users.
    ``session_key`` is the id of one of the session's events, used as a single-column session id.
    """
    bucketed = _with_bucket(drop_hot_key_metadata(events, "user_id"), hot_users, gap)
    window = bucket_window()
    keys = BUCKET_KEYS if hot_users else ["user_id"]
    flagged = repartition_by_size(bucketed, *keys).withColumns(
        {
            "opens_session": _is_session_start("event_ts", "event_ts", window, gap),
            "place": F.row_number().over(window).cast("long"),
        }
    )
    sessionized = flagged.select(
        *bucketed.columns,
        F.count_if("opens_session").over(cumulative_window(window)).alias("session_no"),
        _value_at_session_start("event_ts", window).alias("session_start"),
        (F.col("place") - _value_at_session_start("place", window) + 1).alias(
            "event_no"
        ),
        _value_at_session_start("event_id", window).alias("session_key"),
    )
    if not hot_users:
        return sessionized
    session_columns = ("session_no", "session_start", "session_key")
    return (
        sessionized.join(
            _bucket_session_offsets(bucketed.filter("lane IS NOT NULL"), gap),
            BUCKET_KEYS,
            "left",
        )
        .withColumns(
            {name: F.coalesce(f"continued.{name}", name) for name in session_columns}
        )
        .withColumn(
            "event_no", F.col("event_no") + F.zeroifnull("continued.earlier_events")
        )
        .select(*sessionized.columns)
    )


def _bucket_session_offsets(events: DataFrame, gap: str) -> DataFrame:
    """Return each hot-user bucket's session and the number of earlier events in that session."""
    window = _chunk_window("lane")
    measures = (F.count("*").alias("events"), F.min("event_id").alias("any_event_id"))
    session_offset = F.struct(
        "session_no",
        _value_at_session_start("first_ts", window).alias("session_start"),
        _value_at_session_start("any_event_id", window).alias("session_key"),
        (F.col("earlier") - _value_at_session_start("earlier", window)).alias(
            "earlier_events"
        ),
    )
    return (
        _sessionize_chunks(events, "lane", gap, *measures)
        .withColumn(
            "earlier", F.sum("events").over(cumulative_window(window)) - F.col("events")
        )
        .select(*BUCKET_KEYS, session_offset.alias("continued"))
    )


def sessionize(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Add ``session_no`` (per user), ``session_start`` and ``event_no`` (per session).

    Both numbers start at 1. Events are ordered by time, then id. Inactivity of exactly ``gap``
    does not end a session.
    """
    return sessionize_in_buckets(events, hot_keys(events, "user_id"), gap).drop(
        "lane", "session_key"
    )


def session_plays(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Return the distinct ``(session_key, song_id)`` pairs of songs played in each session."""
    plays = filter_plays(
        sessionize_in_buckets(events, hot_keys(events, "user_id"), gap)
    )
    # Including user_id in the distinct avoids another shuffle when rows are partitioned by user.
    return plays.select("user_id", "session_key", "song_id").distinct().drop("user_id")


def session_spans(
    events: DataFrame, gap: str = SESSION_GAP, weight_col: str | None = None
) -> DataFrame:
    """Return one row per session with its start, end and ``event_count``.

    If ``weight_col`` is given, it holds the number of events that each row represents.
    """
    event_count = F.count("*") if weight_col is None else F.sum(weight_col)
    return (
        session_slices(events, gap, event_count.alias("events"))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("events").alias("event_count"),
        )
    )


def session_summary(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Return each session's start, end, counts by action, distinct songs and seconds played."""
    return (
        sessionize(events, gap)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            *action_counts(),
            F.count_distinct("song_id").alias("distinct_songs"),
            seconds_played(),
        )
    )


def explode_session_slices(sessions: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Explode each session into one row per ``slice`` it spans.

    Two sessions of a user never share a slice, so events can be matched to their session with an
    equi-join on user and slice.
    """
    with_first_slice = sessions.withColumn(
        "slice", tumbling_window_start("session_start", gap)
    )
    slices = F.sequence("slice", "session_end", interval(gap))
    return with_first_slice.withColumn("slice", F.explode(slices))
