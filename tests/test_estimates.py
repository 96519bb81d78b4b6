"""Test sketch-based estimates against exact results."""

from pyspark.sql import functions as F

from listenlake.plans import estimates, streams
from listenlake.reports import sketches
from tests.comparison import create_df, sql_rows


def is_close(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def index_by_key(rows, num_key_cols: int) -> dict:
    rows_by_key = {tuple(row[:num_key_cols]): tuple(row[num_key_cols:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_artist_listeners(spark, data_dir):
    exact = index_by_key(sql_rows(data_dir, estimates.EXACT_ARTIST_LISTENERS_SQL), 3)
    approx = index_by_key(
        estimates.approx_artist_listeners(spark, data_dir).collect(), 3
    )
    assert approx.keys() == exact.keys()
    for key, (plays, listeners) in approx.items():
        assert (
            plays == exact[key][0]
            and listeners >= 1
            and is_close(listeners, exact[key][1])
        )


def test_listen_percentiles(spark, data_dir):
    exact = index_by_key(sql_rows(data_dir, estimates.LISTENED_SECONDS_SQL), 2)
    approx = index_by_key(
        estimates.approx_listen_percentiles(spark, data_dir).collect(), 2
    )
    assert approx.keys() == exact.keys()
    for key, (count, *percentiles) in approx.items():
        (values,) = exact[key]
        assert count == len(values) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in values
            assert sum(v < value for v in values) <= (quantile + 0.005) * count
            assert sum(v <= value for v in values) >= (quantile - 0.005) * count


def assert_heavy_hitters(approx, exact: dict[int, int]) -> None:
    total = sum(exact.values())
    assert {song_id for song_id, n in exact.items() if n * 1000 >= total} <= {
        row[0] for row in approx
    }
    for song_id, estimate, total_plays in approx:
        assert total_plays == total
        assert exact[song_id] * 2000 >= total >= abs(estimate - exact[song_id]) * 2000


def test_heavy_hitter_songs(spark, data_dir):
    approx = estimates.approx_heavy_songs(spark, data_dir).collect()
    assert_heavy_hitters(
        approx, dict(sql_rows(data_dir, estimates.EXACT_PLAY_TRAFFIC_SQL))
    )


def test_heavy_hitter_songs_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    song_id = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 3 == 1, row_id % 999)
        .otherwise(row_id + 1000)
    )
    raw_df = spark.range(0, 300_000, 1, 5).select(
        song_id.alias("song_id"), F.lit("play").alias("action")
    )
    approx = sketches.heavy_hitter_songs(raw_df, merge_lanes=2).collect()
    assert_heavy_hitters(approx, dict(raw_df.groupBy("song_id").count().collect()))


def test_genre_overlap(spark, data_dir):
    audience_rows = sql_rows(data_dir, estimates.GENRE_AUDIENCES_SQL)
    audiences = {genre: set(users) for genre, users in audience_rows}
    approx = index_by_key(estimates.approx_genre_overlap(spark, data_dir).collect(), 2)
    assert approx.keys() == {(a, b) for a in audiences for b in audiences if a < b}
    for (a, b), (approx_union, approx_intersection) in approx.items():
        exact_union = len(audiences[a] | audiences[b])
        assert (
            is_close(approx_union, exact_union)
            and 0 <= approx_intersection <= approx_union
        )
        assert is_close(
            approx_intersection, len(audiences[a] & audiences[b]), exact_union
        )


def test_audience_estimates_when_cardinality_exceeds_sketch_capacity(spark):
    def create_audience_df(song_id: int, start: int, end: int):
        return spark.range(start, end).selectExpr(
            "id AS user_id", f"{song_id}L AS song_id"
        )

    events_df = (
        create_audience_df(1, 0, 200_000)
        .union(create_audience_df(2, 150_000, 300_000))
        .withColumn("action", F.lit("play"))
        .withColumn("event_ts", F.expr("make_timestamp_ntz(2025, 1, song_id, 0, 0, 0)"))
    )
    songs_df = create_df(
        spark, [(1, 9, "a"), (2, 9, "b")], "song_id long, artist_id long, genre string"
    )
    ((_, _, approx_union, approx_intersection),) = sketches.genre_overlap(
        events_df, songs_df
    ).collect()
    assert is_close(approx_union, 300_000) and is_close(
        approx_intersection, 50_000, 300_000
    )
    periods_df = sketches.artist_listeners_by_period(
        sketches.daily_artist_summaries(events_df, songs_df)
    )
    assert [
        is_close(row.listeners_estimate, 300_000) for row in periods_df.collect()
    ] == [True, True]


def test_streaming_daily_reach(spark, data_dir):
    exact = index_by_key(sql_rows(data_dir, streams.EXACT_DAILY_REACH_SQL), 1)
    approx = index_by_key(streams.stream_approx_listeners(spark, data_dir).collect(), 1)
    assert approx.keys() == exact.keys()
    assert all(all(map(is_close, approx[day], exact[day])) for day in exact)
