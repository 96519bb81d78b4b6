"""Checkpointed streaming sinks with exactly-once output across restarts."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from listenlake.session import overridden, run_concurrently
from listenlake.sources.files import parquet_options, parquet_writer
from listenlake.sources.storage import Location
from listenlake.sources.workspace import materialize, scratch_scope

_STREAMING = "spark.sql.streaming"
_CLASSES = "org.apache.spark.sql.execution.streaming"

# Merge events into sessions within each partition before shuffling by user.
STREAM_SETTINGS = {
    f"{_STREAMING}.sessionWindow.merge.sessions.in.local.partition": "true"
}

STATE_ON_DISK = {
    f"{_STREAMING}.stateStore.providerClass": f"{_CLASSES}.state.RocksDBStateStoreProvider",
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
STATE_IN_MEMORY = {
    f"{_STREAMING}.stateStore.providerClass": f"{_CLASSES}.state.HDFSBackedStateStoreProvider"
}

# On a mounted file system, Spark's default checkpoint file manager spawns several processes per
# commit, and Spark writes a checksum file in addition to the one Hadoop already writes.
MOUNTED_CHECKPOINT = {
    f"{_STREAMING}.checkpointFileManagerClass": (
        f"{_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    f"{_STREAMING}.checkpoint.fileChecksum.enabled": "false",
}

# A query copies the session config at startup, so only one query may start at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint, trigger and state store settings for a streaming query.

    ``every`` sets a processing-time trigger interval, such as ``"1 minute"``. If unset, the query
    processes the available data and stops, which suits scheduled jobs.

    By default, state is stored on executor disks and uses the session's shuffle partition count,
    which ``state_partitions`` overrides. ``state_in_memory`` is about three times as fast, but is
    only safe if state is known to fit in the executor heaps. Neither setting can change after the
    first run on a checkpoint. If ``cache_state`` is disabled, a partition stays in memory only
    while its task runs, and every micro-batch reloads it from the checkpoint.

    ``flush`` runs an extra no-data micro-batch to emit results finalized by the new watermark
    immediately. Otherwise, they are emitted when more data arrives.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None
    state_in_memory: bool = False
    flush: bool = True
    cache_state: bool = True

    def start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        """Start the writer for ``stream`` in append mode."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.outputMode("append").option(
            "checkpointLocation", self.checkpoint
        )
        with _START_LOCK, overridden(
            stream.sparkSession, self._settings(stream.sparkSession)
        ):
            return writer.trigger(**trigger).start()

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        settings = STREAM_SETTINGS | (
            STATE_IN_MEMORY if self.state_in_memory else STATE_ON_DISK
        )
        settings[f"{_STREAMING}.noDataMicroBatches.enabled"] = str(self.flush).lower()
        # Cached state outlives its run by up to a minute, so retain it only if a batch will follow.
        retain_state = self.cache_state and (self.flush or self.every is not None)
        settings[f"{_STREAMING}.maxBatchesToRetainInMemory"] = str(int(retain_state))
        if Location(spark, self.checkpoint).is_mounted():
            settings |= MOUNTED_CHECKPOINT
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


def stream_to_parquet(df: DataFrame, path: str, run: RunConfig) -> StreamingQuery:
    """Append to a Parquet folder. The sink's metadata log hides uncommitted files from Spark."""
    return run.start(
        df, df.writeStream.format("parquet").options(path=path, **parquet_options(df))
    )


def for_each_batch(
    df: DataFrame, store: Callable[[str, DataFrame], bool], run: RunConfig
) -> StreamingQuery:
    """Call ``store`` with the name and DataFrame of each micro-batch.

    The name is stable across retries and unique across checkpoints. ``store`` must either scan the
    batch once, or return False if it has already written a batch with that name.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not store(f"{query_id}-{batch_id}", batch):
            # Stateful operators commit their state only when the batch is computed.
            _force_evaluation(batch)

    return run.start(df, df.writeStream.foreachBatch(process_batch))


def for_each_cached_batch(
    df: DataFrame, store: Callable[[str, DataFrame], None], run: RunConfig
) -> StreamingQuery:
    """Like ``for_each_batch``, but cache each batch so ``store`` can scan it repeatedly."""

    def cache_and_store(name: str, batch: DataFrame) -> bool:
        batch.persist()
        try:
            _force_evaluation(batch)
            store(name, batch)
        finally:
            batch.unpersist()
        return True

    return for_each_batch(df, cache_and_store, run)


def for_each_materialized_batch(
    df: DataFrame, store: Callable[[str, DataFrame], None], run: RunConfig
) -> StreamingQuery:
    """Like ``for_each_cached_batch``, but materialize each batch to scratch storage.

    Use this for stateful streams. A cached batch keeps its lineage, so every task of every scan
    would report the metrics of all state partitions.
    """

    def materialize_and_store(name: str, batch: DataFrame) -> bool:
        with scratch_scope():
            store(name, materialize(batch, "micro-batch"))
        return True

    return for_each_batch(df, materialize_and_store, run)


def append_once(rows: DataFrame, path: str, name: str) -> None:
    """Idempotently write the partition ``batch=<name>``, skipping it if it already exists.

    The partition is staged and then renamed into place, so readers never see a partial write.
    """
    sink = Location(rows.sparkSession, path)
    if not (sink / f"batch={name}").exists():
        parquet_writer(rows).parquet(f"{path}/_staged")
        (sink / "_staged").move_to(sink / f"batch={name}")


def fan_out(
    df: DataFrame,
    outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
    run: RunConfig,
) -> StreamingQuery:
    """Apply each path's transformation to every micro-batch and append the result exactly once."""

    def write_all(name: str, batch: DataFrame) -> None:
        def write(path: str) -> None:
            append_once(outputs[path](batch), path, name)

        run_concurrently(batch.sparkSession, write, outputs)

    return for_each_cached_batch(df, write_all, run)


def _force_evaluation(batch: DataFrame) -> None:
    batch.write.format("noop").mode("append").save()
