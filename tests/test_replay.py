"""Tests for backfills that replay a stored table as micro-batches."""

from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise
from unittest.mock import Mock

import pytest

from listenlake.plans.index import all_queries
from listenlake.session import tasks_per_executor
from listenlake.streaming import replay
from listenlake.streaming.sinks import RunConfig, for_each_batch
from tests.comparison import assert_matches_sql, create_df

START = datetime(1969, 12, 31, 12)


def collect_replay_batches(spark, timestamps) -> list[list]:
    batches = []

    def collect_batch(_, batch_df) -> bool:
        batches.append([row.time for row in batch_df.collect()])
        return True

    df = create_df(
        spark, [(ts,) for ts in timestamps], "time timestamp_ntz"
    ).repartition(3)
    backfill = replay.Replay.in_order_of(df, "time")
    backfill.through(partial(for_each_batch, backfill.stream, collect_batch))
    return batches


def test_micro_batches_are_complete_ordered_and_bounded(spark, monkeypatch):
    monkeypatch.setattr(replay, "MAX_ROWS_PER_PARTITION", 5)
    timestamps = [START + timedelta(minutes=20 * n) for n in range(199)] + [
        datetime(9000, 1, 1)
    ]
    batches = collect_replay_batches(spark, timestamps)
    assert sorted(ts for batch in batches for ts in batch) == timestamps
    assert all(max(earlier) < min(later) for earlier, later in pairwise(batches))
    assert len(batches) == 5 and all(abs(len(batch) - 40) < 3 for batch in batches)


def test_replays_rows_with_null_timestamps(spark):
    timestamps = [
        None,
        START,
        START,
        START + timedelta(days=1),
        None,
        START + timedelta(days=2),
    ]
    assert sum(map(len, collect_replay_batches(spark, timestamps))) == len(timestamps)


@pytest.mark.parametrize(
    "name",
    [
        "stream_interval_join",
        "stream_unskipped_plays",
        "stream_window_join",
        "stream_sliding_song_plays",
    ],
)
def test_state_exceeding_heap_is_loaded_per_task(spark, odd_dir, monkeypatch, name):
    row_count = spark.read.parquet(f"{odd_dir}/user_activity.parquet").count()
    heap_bytes = (
        replay.HEAP_BYTES_FOR_SPARK
        + (row_count // 3 + 1) * 2 * replay.HEAP_BYTES_PER_ROW
    )
    monkeypatch.setattr(replay, "executor_heap_bytes", lambda _: heap_bytes)
    monkeypatch.setattr(replay, "tasks_per_executor", lambda _: 2, raising=False)
    configs, original_start = [], RunConfig.start
    monkeypatch.setattr(
        RunConfig,
        "start",
        lambda config, *args: configs.append(config) or original_start(config, *args),
    )
    query = all_queries()[name]
    assert_matches_sql(query.run(spark, odd_dir), odd_dir, query.sql)
    assert [
        (config.state_in_memory, config.state_partitions) for config in configs
    ] == [(True, 3)] * 2
    assert not any(config.cache_state for config in configs)


@pytest.mark.parametrize(
    ("executors", "settings", "tasks"),
    [(3, {}, 4), (5, {}, 3), (0, {}, 12), (3, {"spark.executor.cores": "2"}, 2)],
)
def test_tasks_per_executor_uses_configured_cores_or_executor_count(
    executors, settings, tasks
):
    spark_context = Mock(defaultParallelism=12, getConf=lambda: settings)
    spark_context._jsc.sc().isLocal.return_value = False
    spark_context._jsc.sc().getExecutorMemoryStatus().size.return_value = executors + 1
    assert tasks_per_executor(Mock(sparkContext=spark_context)) == tasks
