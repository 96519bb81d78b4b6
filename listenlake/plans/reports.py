"""Activity, chart, catalog, audience and session reports."""

from pyspark.sql import DataFrame, SparkSession

from listenlake.jobs.daily_totals import DailyTotals
from listenlake.jobs.incremental import EventStore
from listenlake.operators.dimensions import with_song, with_user
from listenlake.operators.sessions import session_spans
from listenlake.plans import sql_terms as sql
from listenlake.plans.events import (
    CLEAN_ACTIVITY_SQL,
    SESSION_EVENTS,
    SESSION_SUMMARY_SQL,
)
from listenlake.plans.inputs import Inputs
from listenlake.plans.loads import INGEST_ARTISTS_SQL
from listenlake.plans.warehouse import SONG_DIMENSION_SQL, USER_DIMENSION_SQL
from listenlake.reports import activity, audience, catalog, charts, session_load
from listenlake.sources.workspace import materialize, create_scratch_folder

WITH_TABLES = f"""
WITH events AS (
    SELECT *, event_ts::DATE AS event_date, date_trunc('week', event_ts)::DATE AS week_start
    FROM ({CLEAN_ACTIVITY_SQL})),
play_events AS (FROM events WHERE action = 'play'),
songs AS ({SONG_DIMENSION_SQL}),
users AS ({USER_DIMENSION_SQL})"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate action counts, distinct listeners and seconds played by day and genre."""
    inputs = Inputs(spark, data_dir)
    return activity.daily_activity(
        with_song(inputs.events, inputs.songs, "genre"), ["genre"]
    )


DAILY_ACTIVITY_SQL = f"""{WITH_TABLES}
SELECT event_date, genre, {sql.ACTION_COUNTS}, count(DISTINCT user_id) AS listeners,
       {sql.SECONDS_PLAYED}
FROM events LEFT JOIN songs USING (song_id)
GROUP BY event_date, genre
"""


def incremental_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily activity, then merge the last week's events and recompute only changed dates."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "daily-totals")
    songs_df = materialize(inputs.songs, "songs")
    event_store = EventStore(spark, f"{scratch_dir}/events")
    totals = DailyTotals(spark, f"{scratch_dir}/totals")
    for batch_id, batch_df in inputs.history_and_last_week().items():
        event_store.merge(batch_id, batch_df)
        totals.refresh(event_store, songs_df)
    return totals.read()


INCREMENTAL_DAILY_ACTIVITY_SQL = DAILY_ACTIVITY_SQL


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate action counts, distinct listeners and seconds played by week, user segment and genre."""
    inputs = Inputs(spark, data_dir)
    events_with_genre_df = with_song(inputs.events, inputs.songs, "genre")
    enriched_df = with_user(events_with_genre_df, inputs.users, "user_segment")
    return activity.weekly_activity(enriched_df, ["user_segment", "genre"])


WEEKLY_ACTIVITY_SQL = f"""{WITH_TABLES}
SELECT week_start, user_segment, genre, {sql.ACTION_COUNTS}, count(DISTINCT user_id) AS listeners,
       {sql.SECONDS_PLAYED}
FROM events LEFT JOIN songs USING (song_id) LEFT JOIN users USING (user_id)
GROUP BY week_start, user_segment, genre
"""


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an activity cube over genre, user segment and length category, including subtotals."""
    inputs = Inputs(spark, data_dir)
    return activity.activity_cube(inputs.events, inputs.songs, inputs.users)


ACTIVITY_CUBE_SQL = f"""{WITH_TABLES}
SELECT * EXCLUDE (pauses) FROM (
    SELECT grouping(genre, user_segment, length_category)::INTEGER AS rollup_level,
           genre, user_segment, length_category, {sql.ACTION_COUNTS},
           count(DISTINCT user_id) AS listeners, {sql.SECONDS_PLAYED}
    FROM events LEFT JOIN songs USING (song_id) LEFT JOIN users USING (user_id)
    GROUP BY CUBE (genre, user_segment, length_category) HAVING count(*) > 0)
"""


def listening_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays and listeners by user segment, day of week and hour."""
    inputs = Inputs(spark, data_dir)
    return activity.listening_heatmap(inputs.events, inputs.users)


LISTENING_HEATMAP_SQL = f"""{WITH_TABLES},
placed AS (
    SELECT user_id, coalesce(user_segment, 'Unknown') AS user_segment,
           isodow(event_ts)::INTEGER AS day_of_week, hour(event_ts)::INTEGER AS event_hour
    FROM play_events LEFT JOIN users USING (user_id)),
grid AS (
    SELECT user_segment, (cell // 24 + 1)::INTEGER AS day_of_week,
           (cell % 24)::INTEGER AS event_hour
    FROM (SELECT user_segment, unnest(range(168)) AS cell FROM placed GROUP BY user_segment))
SELECT user_segment, day_of_week, event_hour, count(user_id) AS plays,
       count(DISTINCT user_id) AS listeners,
       count(user_id) / sum(count(user_id)) OVER (PARTITION BY user_segment) AS share
FROM grid LEFT JOIN placed USING (user_segment, day_of_week, event_hour)
GROUP BY user_segment, day_of_week, event_hour
"""


def domestic_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each market's plays by artist country to compare domestic and foreign listening."""
    inputs = Inputs(spark, data_dir)
    return activity.domestic_listening(
        inputs.events, inputs.song_dimension, inputs.users
    )


DOMESTIC_LISTENING_SQL = f"""{WITH_TABLES},
placed AS (
    SELECT user_id, if(country IS NULL, 'Unmatched', {sql.market("country")}) AS listener_country,
           coalesce(artist_country, 'Unmatched') AS artist_country
    FROM play_events LEFT JOIN songs USING (song_id) LEFT JOIN users USING (user_id))
SELECT listener_country, artist_country, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY listener_country) AS share
FROM placed GROUP BY listener_country, artist_country
"""


def daily_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 10 songs by play count, with title and artist."""
    inputs = Inputs(spark, data_dir)
    return charts.daily_song_chart(inputs.events, inputs.song_dimension)


DAILY_SONG_CHART_SQL = f"""{WITH_TABLES},
counts AS (
    SELECT event_date, song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM play_events GROUP BY ALL)
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY plays DESC, listeners DESC, song_id))
           ::INTEGER AS position,
       song_id, song_title, artist_name, plays, listeners
FROM counts LEFT JOIN songs USING (song_id)
QUALIFY position <= 10
"""


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top 10 artists by weekly listeners, with their previous week's rank."""
    inputs = Inputs(spark, data_dir)
    return charts.weekly_artist_chart(inputs.events, inputs.songs, inputs.users)


WEEKLY_ARTIST_CHART_SQL = f"""{WITH_TABLES},
counts AS (
    SELECT week_start, coalesce(country, 'UNKNOWN') AS user_country, artist_id,
           count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM play_events JOIN songs USING (song_id) LEFT JOIN users USING (user_id) GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY week_start, user_country ORDER BY listeners DESC, plays DESC, artist_id
    ) AS place
    FROM counts)
SELECT r.week_start, r.user_country, r.place::INTEGER AS position, r.artist_id, r.listeners,
       r.plays, earlier.place AS previous_position
FROM ranked r
LEFT JOIN ranked earlier ON earlier.week_start = r.week_start - 7
    AND earlier.user_country = r.user_country AND earlier.artist_id = r.artist_id
WHERE r.place <= 10
"""


def listener_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top 5 artists by plays and their percentile in each artist's audience."""
    inputs = Inputs(spark, data_dir)
    return charts.listener_top_artists(inputs.events, inputs.songs)


LISTENER_TOP_ARTISTS_SQL = f"""{WITH_TABLES}
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id))::INTEGER
           AS position,
       artist_id, count(*) AS plays,
       cume_dist() OVER (PARTITION BY artist_id ORDER BY count(*) DESC) AS top_share
FROM play_events JOIN songs USING (song_id)
GROUP BY user_id, artist_id
QUALIFY position <= 5
"""


def trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top songs by play growth, comparing the last 7 days with the previous 7."""
    inputs = Inputs(spark, data_dir)
    return charts.trending_songs(inputs.events, inputs.songs)


TRENDING_SONGS_SQL = f"""{WITH_TABLES},
counts AS (
    SELECT genre, song_id, count(*) FILTER (days_ago < 7) AS recent_plays,
           count(*) FILTER (days_ago BETWEEN 7 AND 13) AS earlier_plays,
           (recent_plays + 5) / (earlier_plays + 5) AS growth
    FROM (SELECT song_id, (SELECT max(event_date) FROM events) - event_date AS days_ago
          FROM play_events)
    JOIN songs USING (song_id)
    WHERE genre IS NOT NULL GROUP BY genre, song_id)
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY growth DESC, recent_plays DESC, song_id))
           ::INTEGER AS position,
       song_id, recent_plays, earlier_plays, growth
FROM counts WHERE recent_plays > earlier_plays
QUALIFY position <= 10
"""


def play_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all played songs and bucket them into head, middle and long tail by cumulative play share."""
    return charts.play_concentration(Inputs(spark, data_dir).events)


PLAY_CONCENTRATION_SQL = f"""{WITH_TABLES},
ranked AS (
    SELECT *, row_number() OVER w AS position, sum(plays) OVER w AS so_far,
           sum(plays) OVER () AS total
    FROM (SELECT song_id, count(*) AS plays FROM play_events GROUP BY song_id)
    WINDOW w AS (ORDER BY plays DESC, song_id))
SELECT song_id, plays, position, so_far / total AS cumulative_share,
       CASE WHEN (so_far - plays) * 2 < total THEN 'head'
            WHEN (so_far - plays) * 10 < total * 9 THEN 'middle' ELSE 'tail' END AS tier
FROM ranked
"""


def song_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skips, likes, repeat listeners and mean completion rate per song."""
    inputs = Inputs(spark, data_dir)
    return catalog.song_engagement(inputs.events, inputs.songs)


SONG_ENGAGEMENT_SQL = f"""{WITH_TABLES},
counted AS (
    SELECT *, count(*) FILTER (action = 'play') OVER (PARTITION BY song_id, user_id) AS own_plays
    FROM events LEFT JOIN songs USING (song_id))
SELECT * EXCLUDE (pauses) FROM (
    SELECT song_id, {sql.ACTION_COUNTS},
           count(DISTINCT user_id) FILTER (own_plays >= 1) AS listeners,
           count(DISTINCT user_id) FILTER (own_plays >= 2) AS repeat_listeners,
           skips / nullif(plays, 0) AS skip_rate, likes / nullif(plays, 0) AS like_rate,
           avg({sql.COMPLETION}) FILTER (action = 'play') AS mean_completion
    FROM counted GROUP BY song_id)
"""


def artist_monthly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly listeners, new listeners and share of total listening time per artist."""
    inputs = Inputs(spark, data_dir)
    return catalog.artist_monthly_audience(inputs.events, inputs.songs)


ARTIST_MONTHLY_AUDIENCE_SQL = f"""{WITH_TABLES},
dated AS (
    SELECT *, date_trunc('month', event_ts)::DATE AS month_start,
           min(event_ts) OVER (PARTITION BY artist_id, user_id) AS first_play
    FROM play_events JOIN songs USING (song_id)),
monthly AS (
    SELECT artist_id, month_start, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           count(DISTINCT user_id) FILTER (first_play >= month_start) AS new_listeners,
           {sql.SECONDS_PLAYED}
    FROM dated GROUP BY artist_id, month_start)
SELECT *, seconds_played / nullif(sum(seconds_played) OVER (PARTITION BY month_start), 0)
              AS time_share
FROM monthly
"""


def artist_fan_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's conversion funnel: play, like, then another play on a later day."""
    inputs = Inputs(spark, data_dir)
    return catalog.artist_fan_funnel(inputs.events, inputs.songs)


ARTIST_FAN_FUNNEL_SQL = f"""{WITH_TABLES},
credited AS (SELECT events.*, artist_id FROM events JOIN songs USING (song_id)),
listened AS (
    SELECT artist_id, user_id, min(event_ts) AS first_play, max(event_date) AS last_played_on
    FROM credited WHERE action = 'play' GROUP BY ALL),
liked AS (
    SELECT artist_id, user_id, min(event_ts) AS first_like
    FROM credited JOIN listened USING (artist_id, user_id)
    WHERE action = 'like' AND event_ts >= first_play GROUP BY ALL)
SELECT artist_id, count(*) AS listeners, count(first_like) AS likers,
       count(*) FILTER (last_played_on > first_like::DATE) AS fans, fans / listeners AS conversion
FROM listened LEFT JOIN liked USING (artist_id, user_id)
GROUP BY artist_id
"""


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly royalty share under the pro-rata and user-centric models."""
    inputs = Inputs(spark, data_dir)
    return catalog.artist_payout_shares(inputs.events, inputs.songs)


ARTIST_PAYOUT_SHARES_SQL = f"""{WITH_TABLES},
paid AS (
    SELECT artist_id, date_trunc('month', event_ts)::DATE AS month_start,
           count(*) OVER (PARTITION BY month_start) AS all_plays,
           count(*) OVER (PARTITION BY month_start, user_id) AS own_plays,
           count(DISTINCT user_id) OVER (PARTITION BY month_start) AS all_listeners
    FROM play_events JOIN songs USING (song_id) WHERE listened_sec >= 30)
SELECT artist_id, month_start, count(*) AS paid_plays, count(*) / all_plays AS pooled_share,
       sum(1 / own_plays) / all_listeners AS listener_share
FROM paid GROUP BY artist_id, month_start, all_plays, all_listeners
"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's catalog: songs per length category, main genre and unplayed songs."""
    inputs = Inputs(spark, data_dir)
    return catalog.catalog_coverage(inputs.artists, inputs.songs, inputs.events)


CATALOG_COVERAGE_SQL = f"""{WITH_TABLES},
listed AS (
    SELECT *, song_id IN (SELECT song_id FROM play_events) AS played,
           count(*) OVER (PARTITION BY artist_id, genre) AS genre_songs
    FROM songs WHERE song_id IS NOT NULL)
SELECT artist_id, country, count(song_id) AS song_count,
       count(*) FILTER (length_category = 'Short') AS short_songs,
       count(*) FILTER (length_category = 'Standard') AS standard_songs,
       count(*) FILTER (length_category = 'Long') AS long_songs,
       coalesce(sum(duration_sec), 0)::BIGINT AS total_duration_sec,
       count(song_id) FILTER (NOT played) AS unplayed_songs,
       first(genre ORDER BY genre_songs DESC, genre) FILTER (genre IS NOT NULL) AS main_genre
FROM ({INGEST_ARTISTS_SQL}) LEFT JOIN listed USING (artist_id)
GROUP BY artist_id, country
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts, plus new users and stickiness."""
    return audience.rolling_active_users(Inputs(spark, data_dir).events)


ROLLING_ACTIVE_USERS_SQL = f"""{WITH_TABLES},
active AS (
    SELECT DISTINCT user_id, event_date AS seen,
           min(event_date) OVER (PARTITION BY user_id) AS first_seen
    FROM events)
SELECT event_date, count(DISTINCT user_id) FILTER (seen = event_date) AS active_1d,
       count(DISTINCT user_id) FILTER (seen > event_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       count(DISTINCT user_id) FILTER (first_seen = event_date) AS new_users,
       active_1d / nullif(active_28d, 0) AS stickiness
FROM ({sql.date_spine("events")}) LEFT JOIN active ON seen BETWEEN event_date - 27 AND event_date
GROUP BY event_date
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly listener cohort by week offset."""
    return audience.retention_cohorts(Inputs(spark, data_dir).events)


RETENTION_COHORTS_SQL = f"""{WITH_TABLES},
active AS (
    SELECT DISTINCT user_id, week_start, min(week_start) OVER (PARTITION BY user_id) AS cohort_week
    FROM events),
grid AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(week_start) FROM events) - cohort_week) // 7))
                  ::INTEGER AS week_offset
    FROM (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY ALL))
SELECT grid.cohort_week, week_offset, cohort_size, count(user_id) AS active_users,
       count(user_id) / cohort_size AS retention
FROM grid LEFT JOIN active ON active.cohort_week = grid.cohort_week
    AND week_start = grid.cohort_week + 7 * week_offset
GROUP BY grid.cohort_week, week_offset, cohort_size
"""


def audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly active user growth into new, retained, returning and lapsed users."""
    return audience.audience_growth(Inputs(spark, data_dir).events)


AUDIENCE_GROWTH_SQL = f"""{WITH_TABLES},
active AS (
    SELECT DISTINCT user_id, week_start,
           week_start = min(week_start) OVER (PARTITION BY user_id) AS is_new
    FROM events),
states AS (
    SELECT week_start, is_new, is_new IS NOT NULL AS is_active, seen IS NOT NULL AS was_active
    FROM active
    FULL JOIN (SELECT user_id, week_start + 7 AS week_start, true AS seen FROM active)
        USING (user_id, week_start)),
weeks AS (
    SELECT DISTINCT date_trunc('week', event_date)::DATE AS week_start
    FROM ({sql.date_spine("events")}))
SELECT week_start, count(*) FILTER (is_active) AS active_users,
       count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND NOT was_active) AS returning_users,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_users
FROM weeks LEFT JOIN states USING (week_start) GROUP BY week_start
"""


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's longest and current streak of consecutive days with a play."""
    return audience.listening_streaks(Inputs(spark, data_dir).events)


LISTENING_STREAKS_SQL = f"""{WITH_TABLES},
streaks AS (
    SELECT user_id, count(*)::INTEGER AS length, min(event_date) AS first_day,
           max(event_date) = (SELECT max(event_date) FROM events) AS ongoing
    FROM (
        SELECT DISTINCT user_id, event_date,
               event_date - (dense_rank() OVER (PARTITION BY user_id ORDER BY event_date))::INTEGER
                   AS streak
        FROM play_events)
    GROUP BY user_id, streak)
SELECT user_id, sum(length)::INTEGER AS active_days, count(*)::INTEGER AS streak_count,
       max(length) AS longest_days,
       first(first_day ORDER BY length DESC, first_day) AS longest_start,
       max(if(ongoing, length, 0)) AS current_days
FROM streaks GROUP BY user_id
"""


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each known user: activity, recency, skip rate, distinct artists and top genre."""
    inputs = Inputs(spark, data_dir)
    return audience.user_features(inputs.events, inputs.songs, inputs.users)


USER_FEATURES_SQL = f"""{WITH_TABLES},
described AS (
    SELECT *, count(*) FILTER (action = 'play') OVER (PARTITION BY user_id, genre) AS genre_plays
    FROM ({SESSION_EVENTS}) LEFT JOIN songs USING (song_id))
SELECT * EXCLUDE (pauses) FROM (
    SELECT user_id, user_segment, count(DISTINCT session_no) AS sessions,
           count(DISTINCT event_ts::DATE) AS active_days, {sql.ACTION_COUNTS},
           count(DISTINCT artist_id) FILTER (action = 'play') AS distinct_artists,
           first(genre ORDER BY genre_plays DESC, genre)
               FILTER (action = 'play' AND genre IS NOT NULL) AS top_genre,
           skips / nullif(plays, 0) AS skip_rate,
           ((SELECT max(event_date) FROM events) - max(event_ts)::DATE)::INTEGER AS idle_days
    FROM users LEFT JOIN described USING (user_id)
    GROUP BY user_id, user_segment)
"""


def looping_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect, per day, users who inflate play counts by playing one song on repeat."""
    return audience.looping_listeners(Inputs(spark, data_dir).events)


LOOPING_LISTENERS_SQL = f"""{WITH_TABLES},
gaps AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, event_date) AS plays,
           epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (
               PARTITION BY user_id, event_date, song_id ORDER BY event_ts)) AS gap_micros
    FROM play_events)
SELECT user_id, event_date, song_id, count(*) AS song_plays, plays,
       median(gap_micros) / 1e6 AS median_gap_sec
FROM gaps GROUP BY user_id, event_date, song_id, plays
HAVING count(*) >= 30 AND count(*) * 5 >= plays * 4
"""


def session_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact session length percentiles per user segment."""
    inputs = Inputs(spark, data_dir)
    return session_load.session_length_percentiles(
        session_spans(inputs.events), inputs.users
    )


SESSION_LENGTH_PERCENTILES_SQL = f"""{WITH_TABLES},
lengths AS (
    SELECT coalesce(user_segment, 'Unknown') AS user_segment,
           (epoch_us(session_end) - epoch_us(session_start)) // 1000000 AS length
    FROM ({SESSION_SUMMARY_SQL}) LEFT JOIN users USING (user_id))
SELECT user_segment, count(*) AS sessions, avg(length) AS mean_sec,
       list(length ORDER BY length)[(count(*) * 50 + 99) // 100] AS p50_sec,
       list(length ORDER BY length)[(count(*) * 90 + 99) // 100] AS p90_sec,
       list(length ORDER BY length)[(count(*) * 99 + 99) // 100] AS p99_sec,
       max(length) AS max_sec
FROM lengths GROUP BY user_segment
"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per day for capacity planning."""
    return session_load.peak_concurrent_sessions(
        session_spans(Inputs(spark, data_dir).events)
    )


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH pieces AS (
    SELECT *, greatest(session_start, event_date::TIMESTAMP) AS opens
    FROM (
        SELECT session_start, session_end, unnest(generate_series(
            session_start::DATE, session_end::DATE, INTERVAL 1 DAY))::DATE AS event_date
        FROM ({SESSION_SUMMARY_SQL}))),
loads AS (
    SELECT event_date, instant, count(*) AS open_now
    FROM (SELECT DISTINCT event_date, opens AS instant FROM pieces) JOIN pieces USING (event_date)
    WHERE instant BETWEEN opens AND session_end GROUP BY ALL)
SELECT event_date, open_sessions, open_now AS peak_sessions, instant AS peak_ts
FROM loads
JOIN (SELECT event_date, count(*) AS open_sessions FROM pieces GROUP BY ALL) USING (event_date)
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY open_now DESC, instant) = 1
"""
