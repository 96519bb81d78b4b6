"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from listenlake.sources.files import write_parquet
from listenlake.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CLEANUP_CALLBACKS: ContextVar[list[Callable[[], None]]] = ContextVar("removals")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="listenlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder under the checkpoint folder.

    It is removed when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    path = f"{get_checkpoint_folder(spark)}/listenlake-{label}-{uuid.uuid4().hex}"
    _CLEANUP_CALLBACKS.get([]).append(Location(spark, path).make_temporary_folder())
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders that this thread created inside the ``with`` block.

    The block must write its result elsewhere. This lets a job process many batches with scratch
    space for only one.
    """
    callbacks = []
    token = _CLEANUP_CALLBACKS.set(callbacks)
    try:
        yield
    finally:
        _CLEANUP_CALLBACKS.reset(token)
        for cleanup in callbacks:
            cleanup()


class AlternatingCheckpointer:
    """Checkpoints each step of an iterative computation, alternating between two folders."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = create_scratch_folder(spark, label)
        self._steps = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, overwriting the checkpoint from two steps earlier."""
        self._steps += 1
        return write_parquet(df, f"{self._folder}/{self._steps % 2}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, write it to a scratch folder as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives downstream plans accurate size
    statistics and column pruning.
    """
    return write_parquet(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return the copy along with the named aggregates computed on it."""
    materialized = materialize(df, label)
    metrics_df = materialized.agg(*[expr.alias(name) for name, expr in metrics.items()])
    return materialized, metrics_df.first().asDict()
