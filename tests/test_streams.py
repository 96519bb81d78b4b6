"""Tests for late data, state management and checkpoint recovery in the streaming jobs."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from listenlake.functions.times import week_start
from listenlake.operators.events import standardize_events
from listenlake.operators.skew import note_hot_keys
from listenlake.plans import streams
from listenlake.plans.events import STANDARDIZE_EVENTS_SQL
from listenlake.plans.inputs import Inputs
from listenlake.sources.storage import Location
from listenlake.sources.tables import SCHEMAS
from listenlake.streaming import jobs, joins, views, windows
from listenlake.streaming.replay import Replay
from listenlake.streaming.sinks import RunConfig, fan_out, stream_to_parquet
from listenlake.streaming.sources import read_parquet_stream
from tests import odd_tables
from tests.comparison import assert_same_rows, sql_rows
from tests.work import PlanLog

HOUR = timedelta(hours=1)


def make_timestamp(time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"2025-03-09T{time_of_day}")


class ActivityStreamSource:
    """A file source of activity events that tests populate one micro-batch at a time."""

    def __init__(self, spark, folder):
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.checkpoint = folder / "checkpoint"
        self.sink = str(folder / "sink")
        self.run = RunConfig(str(self.checkpoint), state_partitions=2)
        raw_df = read_parquet_stream(spark, str(self.inbox), SCHEMAS["user_activity"])
        self.events = standardize_events(raw_df)

    def send(self, *events) -> None:
        """Write one user's (event ID, time of day, action) rows to a new source subfolder."""
        rows = [
            (n, make_timestamp(time), 1, n, action, 30, make_timestamp(time))
            for n, time, action in events
        ]
        relative_path = f"{len(list(self.inbox.iterdir()))}/activity.parquet"
        odd_tables.write_table(self.inbox / relative_path, "user_activity", rows)

    def drain(self, stream_df) -> int:
        """Write ``stream_df`` to the sink and return the final number of state store rows."""
        query = stream_to_parquet(stream_df, self.sink, self.run)
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    def forget_commit(self, batch_id: int) -> None:
        """Delete a batch's commit log entry to simulate a crash between its write and commit."""
        for path in (self.checkpoint / "commits").glob(f"*{batch_id}*"):
            path.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return ActivityStreamSource(spark, tmp_path)


def test_closed_window_is_emitted_once_and_never_updated(spark, feed):
    counts_df = windows.stream_window_activity(
        windows.stream_watermark(feed.events), "1 hour"
    )
    for batch in (["01:05", "04:00"], ["04:05"], ["01:10", "03:30", "07:00"]):
        feed.send(*[(1, time, "play") for time in batch])
        open_windows = feed.drain(counts_df)
    output_df = spark.read.parquet(feed.sink).select("window_start", "plays")
    assert_same_rows(
        output_df,
        [
            (make_timestamp("01:00"), 1),
            (make_timestamp("03:00"), 1),
            (make_timestamp("04:00"), 2),
        ],
    )
    assert open_windows == 1


def test_deduplication_within_watermark_evicts_expired_ids(spark, feed):
    deduped_df = windows.stream_dedup(
        note_hot_keys(feed.events, "event_id", []), "1 hour"
    )
    feed.send((1, "02:30", "play"), (2, "02:40", "play"))
    assert feed.drain(deduped_df) == 2
    feed.send((1, "02:45", "play"), (3, "09:00", "play"))
    assert feed.drain(deduped_df) == 1
    output_df = spark.read.parquet(feed.sink).select("event_id", "event_ts")
    assert_same_rows(
        output_df,
        [
            (1, make_timestamp("02:30")),
            (2, make_timestamp("02:40")),
            (3, make_timestamp("09:00")),
        ],
    )


@pytest.mark.parametrize(
    ("join", "reaction", "results"),
    [
        (joins.stream_window_join, "like", 11),
        (joins.stream_interval_join, "skip", 11),
        (joins.stream_unskipped_plays, "skip", 10),
    ],
)
def test_stream_stream_joins_evict_state(spark, feed, join, reaction, results):
    watermarked_df = windows.stream_watermark(feed.events)
    early_events = [(n, f"01:00:{n:02}", "play") for n in range(10)] + [
        (10, "01:02", reaction)
    ]
    feed.send(*early_events, (11, "09:00", "play"), (12, "09:01", reaction))
    assert feed.drain(join(watermarked_df, watermarked_df)) <= 3
    assert spark.read.parquet(feed.sink).count() == results


def test_idle_skip_stream_does_not_delay_unskipped_plays(spark, feed):
    feed.send((1, "01:00", "play"), (2, "09:00", "pause"))
    feed.drain(views.unskipped_plays(feed.events))
    assert_same_rows(
        spark.read.parquet(feed.sink), [(1, make_timestamp("01:00"), 1, 1)]
    )


@pytest.mark.parametrize("delay", [None, "1 hour"])
def test_deduplication_runs_in_two_stages_without_hot_key_scan(spark, feed, delay):
    for _ in range(3):
        feed.send(*[(1, "01:00", "play")] * 50, (2, "01:01", "play"))
    deduped_df = windows.stream_dedup(feed.events, delay)
    query = stream_to_parquet(deduped_df, feed.sink, feed.run)
    query.awaitTermination()
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [2, 2 * 3]
    assert_same_rows(spark.read.parquet(feed.sink).select("event_id"), [(1,), (2,)])


@pytest.mark.parametrize("songs", [120, 513, 5_000])
def test_distinct_song_count_is_exact_for_any_session_size(spark, feed, songs):
    plays = [(n, f"{1 + n * 2 // songs:02}:{n % 60:02}", "play") for n in range(songs)]
    later_events = [(-1, "05:00", "like"), (-2, "09:00", "play")]
    for batch in (plays[: songs // 2], plays[songs // 2 :] + later_events):
        feed.send(*batch)
        query = jobs.summarize_sessions(feed.events, feed.sink, feed.run)
        query.awaitTermination()
    sessions_df = spark.read.parquet(feed.sink).select(
        "session_start", "plays", "distinct_songs"
    )
    assert_same_rows(
        sessions_df,
        [(make_timestamp("01:00"), songs, songs), (make_timestamp("05:00"), 0, 1)],
    )


def test_long_session_excludes_songs_from_rows_behind_watermark(spark, feed):
    plays = [(n, f"{1 + n // 120:02}:{n % 60:02}", "play") for n in range(600)]
    late_events = [(1000 + n, "01:30", "play") for n in range(50)]
    for batch in (
        plays,
        [(600, "06:00", "play")],
        [*late_events, (-1, "12:00", "play")],
    ):
        feed.send(*batch)
        jobs.summarize_sessions(feed.events, feed.sink, feed.run).awaitTermination()
    assert_same_rows(
        spark.read.parquet(feed.sink).select("plays", "distinct_songs"), [(601, 601)]
    )


def test_uncommitted_batch_is_not_visible_to_readers(spark, feed, monkeypatch):
    outputs = {feed.sink: lambda df: df.select("event_id")}
    feed.send((1, "01:00", "play"))
    fan_out(feed.events, outputs, feed.run).awaitTermination()
    feed.send((2, "01:01", "play"))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(Location, "move_to", lambda *_: 1 / 0)
        fan_out(feed.events, outputs, feed.run).awaitTermination()
    assert spark.read.parquet(feed.sink, recursiveFileLookup=True).count() == 1
    fan_out(feed.events, outputs, feed.run).awaitTermination()
    assert_same_rows(spark.read.parquet(feed.sink).select("event_id"), [(1,), (2,)])


def test_batch_replay_is_idempotent_for_all_sinks(spark, feed):
    outputs = {
        f"{feed.sink}/all": lambda df: df,
        f"{feed.sink}/ids": lambda df: df.select("event_id"),
    }
    feed.send((1, "01:00", "play"), (2, "01:01", "skip"))
    fan_out(feed.events, outputs, feed.run).awaitTermination()
    feed.forget_commit(0)
    replay_query = fan_out(feed.events, outputs, feed.run)
    replay_query.awaitTermination()
    assert replay_query.lastProgress.numInputRows == 2
    assert [spark.read.parquet(path).count() for path in outputs] == [2, 2]


def test_batch_replay_does_not_double_count_user_totals(spark, feed):
    table = jobs.UserStateTable(spark, feed.sink)
    feed.send((5, "05:00", "play"))
    table.follow(feed.events, feed.run).awaitTermination()
    feed.forget_commit(0)
    feed.send((5, "05:00", "play"), (4, "01:00", "play"))
    for _ in range(2):
        table.follow(feed.events, feed.run).awaitTermination()
    assert_same_rows(
        table.read(),
        [(1, 2, 0, 0, 0, make_timestamp("01:00"), make_timestamp("05:00"), 5)],
    )


def test_query_stays_active_with_processing_time_trigger(spark, feed):
    query = stream_to_parquet(
        feed.events, feed.sink, RunConfig(str(feed.checkpoint), every="1 second")
    )
    try:
        feed.send((1, "01:00", "play"))
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive and spark.read.parquet(feed.sink).count() == 1
    finally:
        query.stop()


def test_deduplication_keeps_one_input_row_per_event(spark, data_dir):
    input_rows = {row[:-1] for row in sql_rows(data_dir, STANDARDIZE_EVENTS_SQL)}
    deduped_rows = [
        tuple(row) for row in streams.stream_dedup(spark, data_dir).collect()
    ]
    assert set(deduped_rows) <= input_rows
    assert sorted(row[0] for row in deduped_rows) == sorted(
        {row[0] for row in input_rows}
    )


def test_bounded_deduplication_repeats_an_id_only_after_an_hour(spark, data_dir):
    input_rows = sql_rows(data_dir, STANDARDIZE_EVENTS_SQL)
    arrivals_by_id = defaultdict(list)
    for row in input_rows:
        arrivals_by_id[row[0]].append(row[-1])
    deduped_rows = [
        tuple(row) for row in streams.stream_dedup_recent(spark, data_dir).collect()
    ]
    assert set(deduped_rows) <= {row[:-1] for row in input_rows}
    counts_by_id = Counter(row[0] for row in deduped_rows)
    for event_id, arrival_times in arrivals_by_id.items():
        eligible_arrivals = [min(arrival_times)]
        for arrival_time in sorted(arrival_times):
            eligible_arrivals += [arrival_time] * (
                arrival_time - eligible_arrivals[-1] > HOUR
            )
        assert 1 <= counts_by_id[event_id] <= len(eligible_arrivals)


def test_bounded_deduplication_keeps_every_id_in_weekly_batches(
    spark, sample_dir, tmp_path
):
    replay = Replay(Inputs(spark, sample_dir).activity, week_start("received_at"))
    deduped_df = views.recently_unique_events(replay.stream)
    replay.through(
        lambda run_config: stream_to_parquet(deduped_df, str(tmp_path), run_config)
    )
    expected = sql_rows(
        sample_dir, f"SELECT DISTINCT event_id FROM ({STANDARDIZE_EVENTS_SQL})"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("event_id").distinct(), expected
    )


def test_rows_are_dropped_only_behind_the_watermark(spark, data_dir):
    input_rows = sql_rows(data_dir, streams.DELIVERIES_BY_WEEK_SQL)
    delivered = Counter()
    on_time = Counter()
    too_late = Counter()
    watermarks = [datetime.min, datetime.min]
    for batch_week in sorted({week for week, _, _ in input_rows}):
        batch_rows = [
            (hour, time) for week, hour, time in input_rows if week == batch_week
        ]
        delivered.update(hour for hour, _ in batch_rows)
        on_time.update(hour for hour, _ in batch_rows if hour + HOUR > watermarks[-1])
        too_late.update(hour for hour, _ in batch_rows if hour + HOUR <= watermarks[-2])
        watermarks.append(
            max(watermarks[-1], max(time for _, time in batch_rows) - HOUR)
        )
    result = streams.stream_late_data(spark, data_dir).collect()
    expected = [
        (hour, count)
        for hour, count in delivered.items()
        if hour + HOUR <= watermarks[-1]
    ]
    assert_same_rows([row[:2] for row in result], expected)
    for hour, total, counted, dropped in result:
        assert (
            counted >= on_time[hour]
            and dropped >= too_late[hour]
            and counted + dropped == total
        )
    assert too_late


@pytest.mark.parametrize(
    ("view", "reaction"),
    [(views.plays_with_likes, "like"), (views.plays_with_skips, "skip")],
)
def test_hot_user_burst_is_joined_across_multiple_tasks(spark, feed, view, reaction):
    for batch in (
        [(-1, "01:01:30", reaction)],
        [(n, "01:01", "play") for n in range(400)],
    ):
        feed.send(*batch)
        joined_df = view(joins.with_hot_users(feed.events, [1], str(feed.checkpoint)))
        feed.drain(
            joined_df.selectExpr("play_event_id", "spark_partition_id() AS task")
        )
    output_rows = spark.read.parquet(feed.sink).collect()
    assert sorted(row.play_event_id for row in output_rows) == list(range(400))
    assert max(Counter(row.task for row in output_rows).values()) < 300


def test_closed_sessions_are_neither_cached_nor_broadcast(spark, feed):
    plan_log = PlanLog(spark)
    feed.send((1, "01:00", "play"), (2, "01:05", "play"), (3, "09:00", "play"))
    jobs.summarize_sessions(feed.events, feed.sink, feed.run).awaitTermination()
    plans = "".join(plan_log.new_plans())
    assert "InMemoryRelation" not in plans and "BroadcastExchange" not in plans
    assert_same_rows(
        spark.read.parquet(feed.sink).select("plays", "distinct_songs"), [(2, 2)]
    )


def test_skip_is_replicated_in_state_only_near_time_bucket_start(feed):
    watermarked_df = windows.stream_watermark(feed.events)
    feed.send((1, "01:00:29", "skip"), (2, "01:00:30", "skip"), (3, "01:04:59", "skip"))
    assert feed.drain(joins.stream_unskipped_plays(watermarked_df, watermarked_df)) == 4


def test_skip_cancels_plays_across_time_bucket_boundary(spark, feed):
    plays = ["01:04:59.999998", "01:04:59.999999", "01:05:00", "01:05:30", "01:10:00"]
    skips = [(10, "01:05:29.999999", "skip"), (11, "01:10:30", "skip")]
    feed.send(
        *[(n, time, "play") for n, time in enumerate(plays)],
        *skips,
        (12, "09:00", "like"),
    )
    feed.drain(
        views.unskipped_plays(feed.events.withColumn("song_id", feed.events.user_id))
    )
    assert_same_rows(spark.read.parquet(feed.sink).select("event_id"), [(0,), (3,)])


def test_window_join_state_stores_window_as_single_timestamp(spark, feed):
    watermarked_df = windows.stream_watermark(feed.events)
    feed.send(
        (1, "01:00", "play"), (2, "01:14:59.999999", "like"), (3, "01:15", "like")
    )
    feed.drain(joins.stream_window_join(watermarked_df, watermarked_df))
    joined_df = spark.read.parquet(feed.sink).select("window_start", "like_event_id")
    assert_same_rows(joined_df, [(make_timestamp("01:00"), 2)])
    state_df = spark.read.load(
        str(feed.checkpoint), format="statestore", joinSide="left"
    )
    assert not [
        dtype
        for _, dtype in state_df.select("key.*", "value.*").dtypes
        if "struct" in dtype
    ]


def test_sliding_windows_close_on_time_and_are_keyed_by_single_timestamp(spark, feed):
    hot_songs_df = views.hot_songs(feed.events, min_plays=1)
    for time, expected in (
        ("02:14:59.999", []),
        ("02:15", [(make_timestamp("00:15"), make_timestamp("01:15"))]),
    ):
        feed.send((1, "01:14:59.999999", "play"), (2, time, "pause"))
        feed.drain(hot_songs_df)
        output_df = spark.read.schema(hot_songs_df.schema).parquet(feed.sink)
        assert [row[:2] for row in output_df.collect()] == expected
    state_df = spark.read.format("statestore").load(str(feed.checkpoint))
    assert [dtype for _, dtype in state_df.select("key.*").dtypes] == [
        "timestamp",
        "bigint",
    ]
