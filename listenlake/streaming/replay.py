"""Backfill by replaying a stored table through a streaming job, one period at a time."""

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.times import epoch_hours
from listenlake.session import (
    executor_heap_bytes,
    shuffle_partitions,
    tasks_per_executor,
)
from listenlake.sources.files import parquet_writer, list_partition_folders
from listenlake.sources.storage import Location
from listenlake.sources.workspace import create_scratch_folder
from listenlake.streaming.sinks import RunConfig
from listenlake.streaming.sources import read_parquet_stream

# Rows per state partition per micro-batch. Below the minimum, a partition isn't worth its overhead.
MAX_ROWS_PER_PARTITION = 2_000_000
MIN_ROWS_PER_PARTITION = 50_000

# Each period is written as one file per core to parallelize decoding, subject to this minimum.
MIN_ROWS_PER_FILE = 5_000

# Heap required per row to keep state in memory. This is three times what the heaviest job needs,
# which stores each row twice: once for deduplication and once for the join.
HEAP_BYTES_PER_ROW = 2_048
HEAP_BYTES_FOR_SPARK = 768 * 2**20

# Limits on partition size and count when state is loaded per task. Every Spark task reports
# metrics for all partitions, so the overhead is quadratic in the partition count.
MAX_ROWS_PER_LOAD = 750_000
MAX_LOADED_PARTITIONS = 1_000

# Period boundaries use the row counts of this many of the busiest hours, enough for ten years.
MAX_COUNTED_HOURS = 100_000


class Replay:
    """A table partitioned into periods that are fed to ``stream`` in ascending name order.

    The job runs once per period and resumes from its checkpoint each time, as it would under a
    scheduler. A period may have any number of files, and is moved into the stream's folder only
    while the job is stopped, so it always forms exactly one micro-batch.

    Runs are sized from the row count. State is kept in memory only if all rows would fit in a
    single executor's heap; otherwise it is kept on disk.
    """

    def __init__(self, rows: DataFrame, period: Column, count: int | None = None):
        self._spark = spark = rows.sparkSession
        count = rows.count() if count is None else count
        self.folder = create_scratch_folder(spark, "replay")
        self.inbox = f"{self.folder}/inbox"
        self._waiting = f"{self.folder}/waiting"
        rows_per_file = max(
            count // (2 * spark.sparkContext.defaultParallelism), MIN_ROWS_PER_FILE
        )
        writer = parquet_writer(rows.withColumn("period", period))
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            self._waiting, partitionBy="period"
        )
        self._periods = list_partition_folders(spark, self._waiting, "period")
        Location(spark, self.inbox).make_folder()
        self.stream = read_parquet_stream(spark, self.inbox, rows.schema).select(
            *rows.columns
        )
        target_partitions = math.ceil(
            count / max(len(self._periods), 1) / MIN_ROWS_PER_PARTITION
        )
        free_heap = executor_heap_bytes(spark) - HEAP_BYTES_FOR_SPARK
        self._run = RunConfig(
            f"{self.folder}/checkpoint",
            state_partitions=min(max(target_partitions, 2), shuffle_partitions(spark)),
            state_in_memory=count * HEAP_BYTES_PER_ROW <= free_heap,
        )

    @classmethod
    def in_order_of(cls, rows: DataFrame, time: str, min_periods: int = 2) -> "Replay":
        """Split rows on hour boundaries of ``time`` into periods of similar, bounded size."""
        hours = _hour_counts(rows, time)
        return cls._cut(
            rows, time, hours, max(min_periods, _required_period_count(rows, hours))
        )

    @classmethod
    def with_state_per_task(cls, rows: DataFrame, time: str) -> "Replay":
        """Build a time-ordered replay for a job that adds every row to state and later evicts it.

        A disk-backed state store needs several random reads for each of those operations. Instead,
        state is split into partitions that fit a task's share of the heap. Each task loads its
        partition from the checkpoint and releases it on completion, so the full state need not fit
        in memory. Each load reads all earlier changes, so only two periods are used. Tables that
        would need too many partitions fall back to the behavior of ``in_order_of``.
        """
        spark = rows.sparkSession
        hours = _hour_counts(rows, time)
        task_heap = (
            executor_heap_bytes(spark) - HEAP_BYTES_FOR_SPARK
        ) // tasks_per_executor(spark)
        rows_per_task = min(max(task_heap // HEAP_BYTES_PER_ROW, 1), MAX_ROWS_PER_LOAD)
        required_partitions = math.ceil(
            sum(count for _, count in hours) / rows_per_task
        )
        if required_partitions > MAX_LOADED_PARTITIONS:
            return cls._cut(
                rows, time, hours, max(2, _required_period_count(rows, hours))
            )
        replay = cls._cut(rows, time, hours, 2)
        cores = spark.sparkContext.defaultParallelism
        replay._run = replace(
            replay._run,
            state_partitions=max(
                required_partitions, min(replay._run.state_partitions, cores)
            ),
            state_in_memory=True,
            cache_state=replay._run.state_in_memory,
        )
        return replay

    @classmethod
    def _cut(
        cls, rows: DataFrame, time: str, hours: list, num_periods: int
    ) -> "Replay":
        cumulative = list(accumulate(count for _, count in hours))
        total, splits = (cumulative[-1], range(1, num_periods)) if hours else (0, ())
        bounds = {
            hours[bisect_left(cumulative, total * n / num_periods)][0] for n in splits
        }
        return cls(rows, _period_label(epoch_hours(time), sorted(bounds)), total)

    def through(self, start: Callable[[RunConfig], StreamingQuery]) -> None:
        """Feed each period to the stream in turn, running the ``start`` query to completion."""
        pending = Location(self._spark, self._waiting)
        inbox = Location(self._spark, self.inbox)
        for period in self._periods:
            (pending / period).move_to(inbox / period)
            query = start(replace(self._run, flush=period == self._periods[-1]))
            try:
                query.awaitTermination()
            finally:
                query.stop()


def _hour_counts(rows: DataFrame, time: str) -> list:
    """Return (hour, row count) pairs for the busiest hours, sorted by hour."""
    counts = rows.groupBy(F.zeroifnull(epoch_hours(time))).count()
    return sorted(counts.orderBy(F.desc("count")).take(MAX_COUNTED_HOURS))


def _required_period_count(rows: DataFrame, hours: list) -> int:
    max_batch_rows = MAX_ROWS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    return math.ceil(sum(count for _, count in hours) / max_batch_rows)


def _period_label(hour: Column, bounds: list[int], offset: int = 0) -> Column:
    """Return the zero-padded count of ``bounds`` before ``hour``, using binary search."""
    if not bounds:
        return F.lit(f"{offset:06}")
    mid = len(bounds) // 2
    right = _period_label(hour, bounds[mid + 1 :], offset + mid + 1)
    return F.when(hour > bounds[mid], right).otherwise(
        _period_label(hour, bounds[:mid], offset)
    )
