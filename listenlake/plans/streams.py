"""Streaming jobs, each run as a backfill over a stored table.

A backfill stops its job between periods and resumes it from the checkpoint. Every query returns
the final contents of the job's sink or table.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.measures import ACTIONS, is_action
from listenlake.functions.times import tumbling_window_start, interval, week_start
from listenlake.operators.entities import ARTIST, SONG, Entity
from listenlake.operators.events import standardize_events
from listenlake.operators.skew import note_hot_keys
from listenlake.plans import sql_terms as sql
from listenlake.plans.events import STANDARDIZE_EVENTS_SQL
from listenlake.plans.inputs import Inputs
from listenlake.plans.loads import INGEST_ARTISTS_SQL, INGEST_SONGS_SQL
from listenlake.plans.warehouse import (
    ARTIST_VERSIONS,
    SONG_VERSIONS,
    USER_DIMENSION_SQL,
)
from listenlake.session import run_concurrently
from listenlake.sources.files import read_parquet
from listenlake.sources.storage import Location
from listenlake.sources.tables import read_table
from listenlake.sources.workspace import materialize
from listenlake.streaming import jobs, joins, messages, views, windows
from listenlake.streaming.etl import LiveTables
from listenlake.streaming.replay import Replay
from listenlake.streaming.sinks import stream_to_parquet


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> Replay:
    """Create a replay of a table in arrival order."""
    return Replay.in_order_of(read_table(spark, data_dir, table), "received_at")


def _replay_by_arrival_time(spark: SparkSession, data_dir: str) -> Replay:
    """Create a replay of user activity in arrival order."""
    return Replay.in_order_of(
        Inputs(spark, data_dir).activity_by("event_id"), "received_at"
    )


def _replay_by_event_time(spark: SparkSession, data_dir: str, *keys: str) -> Replay:
    """Create a replay of user activity in event-time order, recording hot values of ``keys``."""
    activity = reduce(
        note_hot_keys, keys, Inputs(spark, data_dir).activity_by("event_id")
    )
    return Replay.with_state_per_task(
        activity.select(*windows.DEDUP_COLUMNS), "event_ts"
    )


def _read_sink(path: str, template: DataFrame) -> DataFrame:
    """Read a sink using the schema of ``template``, even if nothing has been written to it."""
    Location(template.sparkSession, path).make_folder()
    return read_parquet(template.sparkSession, path, template.schema).select(
        *template.columns
    )


def _run_to_sink(
    replay: Replay, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replay all periods through ``transform`` into a Parquet sink and return its contents."""
    result = transform(replay.stream)
    path = f"{replay.folder}/sink"
    replay.through(partial(stream_to_parquet, result, path))
    return _read_sink(path, result)


def stream_activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON activity messages into typed, validated events, quarantining invalid ones."""
    replay = _replay_table(spark, data_dir, "topic_messages")
    replay.through(partial(jobs.ingest_activity, replay.stream, replay.folder))
    return _read_sink(
        f"{replay.folder}/events", messages.stream_activity(replay.stream)
    )


STREAM_ACTIVITY_INGEST_SQL = f"""{sql.MESSAGE_BODIES_CTE}
SELECT * FROM (
    SELECT message_id, {sql.json_integer("'event_id'")} AS event_id,
           {sql.json_timestamp("'event_ts'")} AS event_ts, {sql.json_integer("'user_id'")} AS user_id,
           {sql.json_integer("'song_id'")} AS song_id,
           lower(trim({sql.json_string("'action'")}, ' ')) AS action,
           {sql.json_integer("'listened_sec'", "INTEGER")} AS listened_sec
    FROM bodies WHERE topic = 'user_activity')
WHERE list_count([event_id, user_id, song_id]) = 3 AND event_ts IS NOT NULL
  AND action IN ('play', 'pause', 'skip', 'like')
"""


def stream_topic_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to a typed topic sink or dead-letter sink and return its destination."""
    replay = _replay_table(spark, data_dir, "topic_messages")
    replay.through(partial(jobs.route_topics, replay.stream, replay.folder))
    routed = messages.route_messages(replay.stream)
    dead_letters = _read_sink(
        f"{replay.folder}/{messages.DEAD_LETTER}", messages.rejects(routed)
    )
    sinks = [
        dead_letters.select(
            "message_id", F.lit(messages.DEAD_LETTER).alias("destination"), "reason"
        )
    ]
    sinks += [
        _read_sink(
            f"{replay.folder}/{topic.name}", messages.topic_records(routed, topic)
        ).select(
            "message_id",
            F.lit(topic.name).alias("destination"),
            F.col(topic.key).alias("record_key"),
            F.col(topic.time).alias("record_ts"),
        )
        for topic in messages.TOPICS
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sinks)


STREAM_TOPIC_ROUTER_SQL = f"""{sql.MESSAGE_BODIES_CTE},
judged AS (
    SELECT message_id, topic, {sql.json_integer("key_field")} AS found_key,
           {sql.json_timestamp("time_field")} AS found_ts,
           CASE WHEN key_field IS NULL THEN 'unknown_topic' WHEN body IS NULL THEN 'not_an_object'
                WHEN found_key IS NULL THEN 'bad_key' WHEN found_ts IS NULL THEN 'bad_time'
           END AS reason
    FROM bodies LEFT JOIN (
        VALUES ('user_activity', 'event_id', 'event_ts'),
               ('song_metadata', 'song_id', 'updated_at'),
               ('artist_metadata', 'artist_id', 'updated_at')
    ) topics(topic, key_field, time_field) USING (topic))
SELECT message_id, if(reason IS NULL, topic, 'dead_letter') AS destination, reason,
       if(reason IS NULL, found_key, NULL) AS record_key,
       if(reason IS NULL, found_ts, NULL) AS record_ts
FROM judged
"""


def _run_metadata_upsert(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    replay = _replay_table(spark, data_dir, entity.update_table)
    table = jobs.MetadataTable(spark, entity, f"{replay.folder}/{entity.plural}")
    table.seed(Inputs(spark, data_dir).cleaned(entity))
    replay.through(partial(table.follow, replay.stream))
    return table.read()


def stream_song_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the song table, handling late, duplicate and invalid updates."""
    return _run_metadata_upsert(spark, data_dir, SONG)


STREAM_SONG_UPSERT_SQL = f"""
SELECT * FROM ({SONG_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY updated_at DESC NULLS LAST) = 1
"""


def stream_artist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the artist table, handling late, duplicate and invalid updates."""
    return _run_metadata_upsert(spark, data_dir, ARTIST)


STREAM_ARTIST_UPSERT_SQL = f"""
SELECT * FROM ({ARTIST_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY updated_at DESC NULLS LAST) = 1
"""


def stream_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a song table directly from the JSON song updates in the broker messages."""
    replay = _replay_table(spark, data_dir, "topic_messages")
    path = f"{replay.folder}/songs"
    replay.through(partial(jobs.stream_metadata, replay.stream, SONG, path))
    return jobs.MetadataTable(spark, SONG, path).read()


STREAM_METADATA_SQL = f"""{sql.MESSAGE_BODIES_CTE},
updates AS (
    SELECT {sql.json_integer("'song_id'")} AS song_id,
           {sql.json_string("'song_title'")} AS song_title,
           {sql.json_integer("'artist_id'")} AS artist_id, {sql.json_string("'genre'")} AS genre,
           json_extract_string(body, 'duration_sec') AS duration_sec,
           {sql.json_timestamp("'updated_at'")} AS updated_at
    FROM bodies WHERE topic = 'song_metadata')
SELECT song_id, song_title, artist_id, genre, duration_sec, length_category, updated_at
FROM ({sql.valid_songs("updates")}) WHERE song_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY song_id
    ORDER BY updated_at DESC, song_title, artist_id, genre NULLS LAST, duration_sec) = 1
"""


def run_streaming_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the catalog, events and daily artist summary from all three topics."""
    inputs = Inputs(spark, data_dir)
    replay = _replay_table(spark, data_dir, "topic_messages")
    tables = LiveTables(spark, f"{replay.folder}/tables")
    run_concurrently(
        spark,
        lambda entity: tables.seed(entity, inputs.cleaned(entity)),
        (SONG, ARTIST),
    )
    replay.through(partial(tables.follow, replay.stream))
    return tables.summary.read()


RUN_STREAMING_ETL_SQL = f"""{sql.MESSAGE_BODIES_CTE},
artist_updates AS (
    SELECT {sql.json_integer("'artist_id'")} AS artist_id,
           {sql.json_string("'artist_name'")} AS artist_name,
           {sql.json_string("'country'")} AS country, {sql.json_timestamp("'updated_at'")} AS updated_at
    FROM bodies WHERE topic = 'artist_metadata'),
artists AS (
    FROM (FROM ({sql.standardized_artists("artist_updates")})
          WHERE artist_id > 0 AND updated_at IS NOT NULL
          UNION ALL BY NAME FROM ({INGEST_ARTISTS_SQL}))
    QUALIFY row_number() OVER (
        PARTITION BY artist_id
        ORDER BY updated_at DESC NULLS LAST, artist_name NULLS LAST, country) = 1),
songs AS (
    FROM (FROM ({STREAM_METADATA_SQL}) UNION ALL BY NAME FROM ({INGEST_SONGS_SQL}))
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY updated_at DESC NULLS LAST) = 1),
events AS (
    FROM ({STREAM_ACTIVITY_INGEST_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_ts, user_id, song_id, action, listened_sec NULLS LAST) = 1)
SELECT event_ts::DATE AS event_date, artist_id, artist_name, country AS artist_country,
       {sql.ACTION_COUNTS}, count(DISTINCT user_id) AS listeners, {sql.SECONDS_PLAYED}
FROM events LEFT JOIN songs USING (song_id) LEFT JOIN artists USING (artist_id)
GROUP BY ALL
"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events regardless of how late the duplicates arrive."""
    return _run_to_sink(_replay_by_arrival_time(spark, data_dir), views.unique_events)


def stream_dedup_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicates that arrive within an hour of each other, keeping state bounded."""
    return _run_to_sink(
        _replay_by_arrival_time(spark, data_dir), views.recently_unique_events
    )


_WITH_LIVE_EVENTS = f"""
WITH events AS (
    SELECT DISTINCT event_id, event_ts, user_id, song_id, action FROM ({STANDARDIZE_EVENTS_SQL})),
watermark AS (SELECT max(event_ts) - INTERVAL 1 HOUR FROM events)"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions in one-hour tumbling windows, emitting each window once it closes."""
    return _run_to_sink(_replay_by_event_time(spark, data_dir), views.hourly_activity)


STREAM_HOURLY_ACTIVITY_SQL = f"""{_WITH_LIVE_EVENTS}
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, {sql.ACTION_COUNTS}
FROM (SELECT *, date_trunc('hour', event_ts) AS window_start FROM events)
WHERE window_start + INTERVAL 1 HOUR <= (FROM watermark)
GROUP BY window_start
"""


def stream_sliding_song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with at least three plays in one-hour windows that slide every 15 minutes."""
    return _run_to_sink(_replay_by_event_time(spark, data_dir), views.hot_songs)


STREAM_SLIDING_SONG_PLAYS_SQL = f"""{_WITH_LIVE_EVENTS},
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM events)
SELECT * EXCLUDE (pauses) FROM (
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, song_id, {sql.ACTION_COUNTS}
    FROM windowed GROUP BY window_start, song_id)
WHERE plays >= 3 AND window_end <= (FROM watermark)
"""


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly activity in batches by arrival week and report the events dropped as late."""
    activity = Inputs(spark, data_dir).activity
    emitted = _run_to_sink(
        Replay(activity, week_start("received_at")), views.hourly_deliveries
    )
    events = standardize_events(activity)
    watermark = events.agg(F.max("event_ts")).scalar() - interval(
        windows.ALLOWED_LATENESS
    )
    on_time_count = F.zeroifnull(sum(F.col(f"{action}s") for action in ACTIONS))
    return (
        events.groupBy(
            tumbling_window_start("event_ts", "1 hour").alias("window_start")
        )
        .agg(F.count("*").alias("delivered"))
        .filter(F.col("window_start") + interval("1 hour") <= watermark)
        .join(emitted, "window_start", "left")
        .select(
            "window_start",
            "delivered",
            on_time_count.alias("counted"),
            (F.col("delivered") - on_time_count).alias("dropped"),
        )
    )


DELIVERIES_BY_WEEK_SQL = f"""
SELECT date_trunc('week', received_at) AS batch, date_trunc('hour', event_ts) AS hour, event_ts
FROM ({STANDARDIZE_EVENTS_SQL})
"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a summary of each listening session once it has closed."""
    replay = _replay_by_event_time(spark, data_dir)
    path = f"{replay.folder}/sessions"
    replay.through(partial(jobs.summarize_sessions, replay.stream, path))
    closed_sessions = windows.stream_sessions(views.live_events(replay.stream))
    return _read_sink(
        path, closed_sessions.withColumn("distinct_songs", F.lit(0).cast("long"))
    )


STREAM_SESSIONS_SQL = f"""{_WITH_LIVE_EVENTS}
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, {sql.ACTION_COUNTS},
       count(DISTINCT song_id) AS distinct_songs
FROM ({sql.with_sessions("events")})
GROUP BY user_id, session_no HAVING session_end + INTERVAL 30 MINUTE <= (FROM watermark)
"""


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming events with song and user attributes and the completion ratio."""
    inputs = Inputs(spark, data_dir)
    replay = _replay_table(spark, data_dir, "user_activity")
    songs = materialize(inputs.songs, "songs")
    users = materialize(inputs.users, "users")
    return _run_to_sink(
        replay, lambda raw: joins.stream_enrich(standardize_events(raw), songs, users)
    )


STREAM_ENRICH_SQL = f"""
SELECT event_id, event_ts, user_id, song_id, action, artist_id, genre, length_category,
       user_segment, country AS user_country, {sql.COMPLETION} AS completion
FROM ({STANDARDIZE_EVENTS_SQL})
LEFT JOIN ({INGEST_SONGS_SQL}) USING (song_id) LEFT JOIN ({USER_DIMENSION_SQL}) USING (user_id)
"""


def stream_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's plays and likes within the same 15-minute tumbling window."""
    return _run_to_sink(
        _replay_by_event_time(spark, data_dir, "user_id"), views.plays_with_likes
    )


STREAM_WINDOW_JOIN_SQL = f"""{_WITH_LIVE_EVENTS},
windowed AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start FROM events)
SELECT user_id, window_start, p.event_id AS play_event_id, p.event_ts AS play_ts,
       l.event_id AS like_event_id, l.event_ts AS like_ts, p.song_id = l.song_id AS same_song
FROM windowed p JOIN windowed l USING (user_id, window_start)
WHERE p.action = 'play' AND l.action = 'like'
"""


def stream_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to the same user's skips in the following five minutes."""
    return _run_to_sink(
        _replay_by_event_time(spark, data_dir, "user_id"), views.plays_with_skips
    )


STREAM_INTERVAL_JOIN_SQL = f"""{_WITH_LIVE_EVENTS}
SELECT user_id, p.event_id AS play_event_id, p.event_ts AS play_ts, s.event_id AS skip_event_id,
       s.event_ts AS skip_ts, p.song_id = s.song_id AS same_song,
       (epoch_us(s.event_ts) - epoch_us(p.event_ts)) // 1000 AS delay_ms
FROM events p JOIN events s USING (user_id)
WHERE p.action = 'play' AND s.action = 'skip'
  AND s.event_ts > p.event_ts AND s.event_ts <= p.event_ts + INTERVAL 5 MINUTE
"""


def stream_unskipped_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays confirmed as not skipped within 30 seconds, up to a completeness cutoff.

    The cutoff is 61 minutes before the last play or the last skip, whichever is earlier: the
    allowed lateness, plus one minute to cover the join interval.
    """
    plays = _run_to_sink(
        _replay_by_event_time(spark, data_dir, "user_id"), views.unskipped_plays
    )
    last_play_ts = F.max(F.when(is_action("play"), F.col("event_ts")))
    last_skip_ts = F.max(F.when(is_action("skip"), F.col("event_ts")))
    earliest_end_ts = F.when(
        last_skip_ts.isNotNull(), F.least(last_play_ts, last_skip_ts)
    )
    end_ts = (
        standardize_events(Inputs(spark, data_dir).activity)
        .agg(earliest_end_ts)
        .scalar()
    )
    return plays.filter(F.col("event_ts") <= end_ts - interval("61 minutes"))


STREAM_UNSKIPPED_PLAYS_SQL = f"""{_WITH_LIVE_EVENTS}
SELECT event_id, event_ts, user_id, song_id
FROM events p
WHERE action = 'play'
  AND event_ts + INTERVAL 61 MINUTE <= (SELECT max(event_ts) FROM events WHERE action = 'play')
  AND event_ts + INTERVAL 61 MINUTE <= (SELECT max(event_ts) FROM events WHERE action = 'skip')
  AND NOT EXISTS (
      FROM events s WHERE s.action = 'skip' AND s.user_id = p.user_id AND s.song_id = p.song_id
      AND s.event_ts BETWEEN p.event_ts AND p.event_ts + INTERVAL 30 SECOND)
"""


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's running totals and last played song, including all late events."""
    replay = _replay_by_arrival_time(spark, data_dir)
    table = jobs.UserStateTable(spark, f"{replay.folder}/users")
    replay.through(partial(table.follow, standardize_events(replay.stream)))
    return table.read()


STREAM_USER_STATE_SQL = f"""{_WITH_LIVE_EVENTS}
SELECT user_id, {sql.ACTION_COUNTS}, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       last(song_id ORDER BY event_ts, event_id, song_id) FILTER (action = 'play') AS last_song_id
FROM events GROUP BY user_id
"""


def stream_approx_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct listeners and songs using small, fixed-size state per day."""
    return _run_to_sink(_replay_by_event_time(spark, data_dir), views.daily_reach)


EXACT_DAILY_REACH_SQL = f"""
WITH events AS ({STANDARDIZE_EVENTS_SQL})
SELECT event_ts::DATE, count(DISTINCT user_id), count(DISTINCT song_id) FROM events
WHERE event_ts::DATE + INTERVAL 25 HOUR <= (SELECT max(event_ts) FROM events)
GROUP BY ALL
"""
