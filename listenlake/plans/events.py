"""Event cleaning, sessionization and in-session sequence queries."""

from pyspark.sql import DataFrame, SparkSession

from listenlake.operators import events, sequences, sessions
from listenlake.plans import sql_terms as sql
from listenlake.plans.inputs import Inputs


def standardize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events with standardized actions, without deduplicating."""
    return events.standardize_events(Inputs(spark, data_dir).activity)


STANDARDIZE_EVENTS_SQL = """
SELECT * REPLACE (lower(trim(action, ' ')) AS action)
FROM user_activity
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL AND user_id IS NOT NULL
  AND song_id IS NOT NULL AND lower(trim(action, ' ')) IN ('play', 'pause', 'skip', 'like')
"""


def clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the earliest valid row per event id, as input to all batch analytics."""
    return Inputs(spark, data_dir).events


CLEAN_ACTIVITY_SQL = f"""
SELECT * EXCLUDE (received_at) FROM ({STANDARDIZE_EVENTS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY event_ts, user_id, song_id, action, listened_sec NULLS LAST) = 1
"""

SESSION_EVENTS = sql.with_sessions(f"({CLEAN_ACTIVITY_SQL})")


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a session and sequence number, splitting at gaps over 30 minutes."""
    session_events = sessions.sessionize(Inputs(spark, data_dir).events_by("user_id"))
    return session_events.select(
        "event_id", "user_id", "event_ts", "session_no", "event_no"
    )


SESSIONIZE_SQL = f"""
SELECT event_id, user_id, event_ts, session_no,
       row_number() OVER (PARTITION BY user_id, session_no ORDER BY event_ts, event_id) AS event_no
FROM ({SESSION_EVENTS})
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start, end, action counts, distinct songs and seconds played."""
    return sessions.session_summary(Inputs(spark, data_dir).events_by("user_id"))


SESSION_SUMMARY_SQL = f"""
SELECT user_id, session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
       {sql.ACTION_COUNTS}, count(DISTINCT song_id) AS distinct_songs, {sql.SECONDS_PLAYED}
FROM ({SESSION_EVENTS})
GROUP BY user_id, session_no
"""


def play_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with the pauses, skips and likes attributed to it."""
    outcomes = sequences.play_outcomes(Inputs(spark, data_dir).events_by("user_id"))
    return outcomes.drop("event_ts", "skip_ts")


PLAY_OUTCOMES_SQL = f"""
WITH owned AS (
    SELECT *, count(*) FILTER (action = 'play') OVER (
        PARTITION BY user_id, session_no, song_id ORDER BY event_ts, event_id) AS play_no
    FROM ({SESSION_EVENTS}))
SELECT min(event_id) FILTER (action = 'play') AS event_id, user_id, song_id,
       count(*) FILTER (action = 'pause') AS pauses,
       bool_or(action = 'skip') AS skipped, bool_or(action = 'like') AS liked,
       (epoch_us(min(event_ts) FILTER (action = 'skip')) - epoch_us(min(event_ts))) // 1000
           AS skip_after_ms
FROM owned WHERE play_no > 0
GROUP BY user_id, session_no, song_id, play_no
"""


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute song-to-song transition probabilities within sessions."""
    return sequences.song_transitions(Inputs(spark, data_dir).events_by("user_id"))


SONG_TRANSITIONS_SQL = f"""
WITH steps AS (
    SELECT user_id, song_id AS to_song_id,
           lag(song_id) OVER (PARTITION BY user_id, session_no ORDER BY event_ts, event_id)
               AS from_song_id
    FROM ({SESSION_EVENTS}) WHERE action = 'play')
SELECT from_song_id, to_song_id, count(*) AS transitions, count(DISTINCT user_id) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY from_song_id) AS probability
FROM steps WHERE from_song_id <> to_song_id
GROUP BY from_song_id, to_song_id
"""
