"""SparkSession helpers and recommended settings. The library works with any session."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "listenlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def executor_heap_bytes(spark: SparkSession) -> int:
    """Return the heap size in bytes of one executor, or of the driver in local mode."""
    context = spark.sparkContext._jsc.sc()
    if context.isLocal():
        return spark._jvm.Runtime.getRuntime().maxMemory()
    return context.executorMemory() * 2**20


def tasks_per_executor(spark: SparkSession) -> int:
    """Return the task slots per executor, splitting default parallelism evenly if not configured."""
    context = spark.sparkContext
    if context._jsc.sc().isLocal():
        return context.defaultParallelism
    if cores := context.getConf().get("spark.executor.cores"):
        return int(cores)
    # Exclude the driver, which is listed alongside the executors.
    num_executors = context._jsc.sc().getExecutorMemoryStatus().size() - 1
    return math.ceil(context.defaultParallelism / max(num_executors, 1))


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to independent items in a thread pool so their Spark jobs run concurrently.

    Waits for all items to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
