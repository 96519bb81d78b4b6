"""ML model queries. Predictive models are backtested on a holdout of the most recent days.

Model output has no SQL equivalent, so each query's SQL provides ground truth or a baseline
for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession

from listenlake.models import (
    churn,
    embeddings,
    forecast,
    genres,
    recommendations,
    segments,
    skips,
)
from listenlake.models.training import is_before, split_holdout
from listenlake.plans.events import PLAY_OUTCOMES_SQL
from listenlake.plans.inputs import Inputs
from listenlake.plans.reports import WITH_TABLES

_WITH_AGES = f"""{WITH_TABLES},
aged AS (SELECT *, (SELECT max(event_date) FROM events) - event_date AS days_ago FROM events)"""


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unplayed songs per listener, holding out the last week from training."""
    events, holdout_start = split_holdout(Inputs(spark, data_dir).events, days=7)
    return recommendations.recommend_songs(events.filter(is_before(holdout_start)))


PLAYS_AROUND_HOLD_OUT_SQL = f"""{_WITH_AGES}
SELECT user_id, song_id, days_ago < 7 AS held_out FROM aged WHERE action = 'play'
"""


def predict_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted skip probability and actual outcome for each play in the last week."""
    inputs = Inputs(spark, data_dir)
    events, holdout_start = split_holdout(inputs.events, days=7)
    return skips.predict_skips(events, inputs.songs, inputs.users, holdout_start)


SKIP_RATE_BASELINE_SQL = f"""{_WITH_AGES}
SELECT event_id, skipped,
       coalesce(avg(known) OVER (PARTITION BY user_id), avg(known) OVER ())
FROM (SELECT o.*, if(days_ago >= 7, skipped::INTEGER, NULL) AS known
      FROM ({PLAY_OUTCOMES_SQL}) o JOIN aged USING (event_id))
QUALIFY known IS NULL ORDER BY event_id
"""


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual churn (no activity in the last two weeks) per user."""
    inputs = Inputs(spark, data_dir)
    user_days, holdout_start = split_holdout(
        churn.get_active_user_days(inputs.events), churn.HORIZON_DAYS, "event_date"
    )
    return churn.predict_churn(user_days, inputs.users, holdout_start)


CHURN_RECENCY_BASELINE_SQL = f"""{_WITH_AGES}
SELECT user_id, min(days_ago) >= 14, min(days_ago) FILTER (days_ago >= 14) AS idle
FROM aged GROUP BY user_id HAVING idle < 14 + 28 ORDER BY user_id
"""


def cluster_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into eight segments by the genres they play."""
    inputs = Inputs(spark, data_dir)
    return segments.cluster_listeners(inputs.events, inputs.songs)


PLAYED_GENRES_SQL = f"""{WITH_TABLES}
SELECT user_id, genre FROM play_events JOIN songs USING (song_id) WHERE genre IS NOT NULL
"""


def infer_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every song, to impute missing labels and cross-check existing ones."""
    inputs = Inputs(spark, data_dir)
    return genres.infer_genres(inputs.songs, inputs.events_by("user_id"))


KNOWN_GENRES_SQL = f"""{WITH_TABLES}
SELECT song_id, nullif(genre, ''), artist_id FROM songs WHERE song_id IS NOT NULL
"""


def forecast_genre_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily plays per genre for the last week."""
    inputs = Inputs(spark, data_dir)
    daily_plays = forecast.count_daily_genre_plays(inputs.events, inputs.songs)
    genre_days, holdout_start = split_holdout(daily_plays, days=7, time="event_date")
    return forecast.forecast_genre_plays(genre_days, holdout_start)


LAST_WEEK_BASELINE_SQL = f"""{_WITH_AGES},
tagged AS (
    FROM aged JOIN songs USING (song_id) WHERE action = 'play' AND genre IS NOT NULL),
grid AS (SELECT genre, unnest(range(7)) AS n FROM tagged WHERE days_ago >= 7 GROUP BY genre)
SELECT genre, (SELECT max(event_date) FROM events) - n::INTEGER,
       count(*) FILTER (days_ago = n), count(*) FILTER (days_ago = n + 7)
FROM grid JOIN tagged USING (genre) GROUP BY genre, n
"""


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each played song from in-session play sequences."""
    return embeddings.train_song_embeddings(
        Inputs(spark, data_dir).events_by("user_id")
    )


PLAYED_SONGS_SQL = f"""{WITH_TABLES}
SELECT song_id, count(*), genre FROM play_events LEFT JOIN songs USING (song_id)
GROUP BY ALL ORDER BY song_id
"""
