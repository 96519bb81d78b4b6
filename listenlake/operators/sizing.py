"""Partition sizing based on input size. Estimates affect the query plan, never the result."""

import math

from pyspark.sql import DataFrame

# Target on-disk bytes for a task that sorts its rows several times: about 400,000 events.
STORED_BYTES_PER_TASK = 8 * 2**20

# The value Spark reports for a source of unknown size.
_UNKNOWN_SIZE = 2**63 - 1


def stored_bytes(df: DataFrame) -> int:
    """Return the size of the largest source of ``df`` from plan statistics, without a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    num_leaves = 0 if df.isStreaming else leaves.size()
    # Skip RDD-backed sources, such as a micro-batch, whose size estimates are unreliable.
    sources = [
        leaf
        for leaf in map(leaves.apply, range(num_leaves))
        if leaf.nodeName() != "LogicalRDD"
    ]
    sizes = [int(leaf.stats().sizeInBytes()) for leaf in sources]
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate how many partitions of ``STORED_BYTES_PER_TASK`` the input of ``df`` needs."""
    return math.ceil(stored_bytes(df) / STORED_BYTES_PER_TASK)


def is_large(df: DataFrame) -> bool:
    """Return whether the estimated partition count exceeds the default parallelism."""
    return (
        estimate_partition_count(df) > df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that a larger input yields more partitions, not larger ones.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, which can mean millions of
    narrow rows held by every sort and aggregation in the stage. Inputs too small to use every core
    are left to AQE.
    """
    return df.repartition(estimate_partition_count(df), *keys) if is_large(df) else df
