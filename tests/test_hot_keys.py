"""Test queries that use a skew-handling plan for hot keys against their SQL definitions."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from listenlake.operators import skew
from listenlake.plans.index import all_queries
from listenlake.plans.inputs import Inputs
from listenlake.plans.models import recommend_songs
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_same_rows

HOT_KEY_SPLIT_QUERIES = (
    "sessionize",
    "session_summary",
    "play_outcomes",
    "song_transitions",
    "enrich_activity",
    "build_listening_fact",
    "song_history",
    "artist_history",
    "plays_as_of_catalog",
    "similar_songs",
    "song_influence_rank",
    "frequent_artist_sets",
    "stream_hourly_activity",
    "stream_sessions",
    "stream_window_join",
    "stream_interval_join",
    "stream_unskipped_plays",
    "stream_user_state",
)


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write small tables in which a user, a song and a duplicated event qualify as hot keys."""
    tables = odd_tables.generate_tables()
    activity_rows = tables["user_activity"]
    hot_event = next(
        row for row in activity_rows if None not in row and row[4] == "play"
    )
    activity_rows += [hot_event] * (len(activity_rows) // 2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_HOT_ROWS", 0)
        patch.setattr(skew, "COUNTED_SHARE", 1.0)
        yield odd_tables.write(tmp_path_factory.mktemp("hot"), tables)


@pytest.fixture(scope="module")
def results(spark, hot_dir):
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(all_queries()[name].run, spark.newSession(), hot_dir)
            for name in HOT_KEY_SPLIT_QUERIES
        }


@pytest.mark.parametrize(
    ("table", "key"),
    [
        ("user_activity", "user_id"),
        ("user_activity", "song_id"),
        ("user_activity", "event_id"),
        ("song_metadata", "song_id"),
        ("artist_metadata", "artist_id"),
    ],
)
def test_detects_hot_keys(spark, hot_dir, table, key):
    assert skew.hot_keys(Inputs(spark, hot_dir).table(table), key)


@pytest.mark.parametrize("name", HOT_KEY_SPLIT_QUERIES)
def test_hot_key_splitting_preserves_query_results(results, hot_dir, name):
    assert_matches_sql(results[name].result(), hot_dir, all_queries()[name].sql)


def test_hot_key_splitting_preserves_recommendations(spark, hot_dir, monkeypatch):
    split_df = recommend_songs(spark, hot_dir)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10**9)
    assert_same_rows(split_df, recommend_songs(spark, hot_dir))
