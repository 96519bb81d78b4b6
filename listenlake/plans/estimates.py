"""Approximate queries using bounded-size sketches, each with reference SQL for exact values."""

from pyspark.sql import DataFrame, SparkSession

from listenlake.plans.inputs import Inputs
from listenlake.plans.reports import WITH_TABLES
from listenlake.reports import sketches
from listenlake.sources.workspace import materialize


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily listener sketches per artist and roll them up by week and month."""
    inputs = Inputs(spark, data_dir)
    daily_sketches = sketches.daily_artist_summaries(inputs.events, inputs.songs)
    return sketches.artist_listeners_by_period(
        materialize(daily_sketches, "artist-days")
    )


EXACT_ARTIST_LISTENERS_SQL = f"""{WITH_TABLES}
SELECT artist_id, grain, date_trunc(grain, event_ts)::DATE,
       count(*), count(DISTINCT user_id)
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM play_events)
JOIN songs USING (song_id)
GROUP BY ALL
"""


def approx_listen_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of seconds listened for plays and skips, per genre."""
    inputs = Inputs(spark, data_dir)
    return sketches.listen_percentiles(inputs.events, inputs.songs)


LISTENED_SECONDS_SQL = f"""{WITH_TABLES}
SELECT genre, action, list(listened_sec) FROM events LEFT JOIN songs USING (song_id)
WHERE action IN ('play', 'skip') AND listened_sec IS NOT NULL GROUP BY ALL
"""


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: songs that account for at least 0.1% of raw play events."""
    return sketches.heavy_hitter_songs(Inputs(spark, data_dir).activity)


EXACT_PLAY_TRAFFIC_SQL = """
SELECT song_id, count(*) FROM user_activity
WHERE song_id IS NOT NULL AND lower(trim(action, ' ')) = 'play' GROUP BY ALL
"""


def approx_genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of genres."""
    inputs = Inputs(spark, data_dir)
    return sketches.genre_overlap(inputs.events, inputs.songs)


GENRE_AUDIENCES_SQL = f"""{WITH_TABLES}
SELECT genre, list(DISTINCT user_id) FROM play_events JOIN songs USING (song_id)
WHERE genre IS NOT NULL GROUP BY ALL
"""
