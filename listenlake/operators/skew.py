"""Skew detection: finding hot keys, which have too many rows for one task.

Operators that sort by a key look up its hot values first and split only those groups into blocks.
All other groups use a cheaper plain window. Hot keys affect the query plan, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.session import shuffle_partitions

# A group below this size is cheap to sort, even if it dominates a small table.
MIN_HOT_ROWS = 10_000

# A 1% sample is enough to detect hot keys and avoids shuffling all the rare ones.
COUNTED_SHARE = 0.01

_NOTE = "hot_keys"


def hot_keys(df: DataFrame, column: str) -> list:
    """Return the values of ``column`` that would each fill more than half a shuffle partition.

    This yields fewer than two per partition, regardless of table size. Detection scans the column
    once, unless ``note_hot_keys`` has cached the result in its metadata. A streaming DataFrame
    cannot be counted, so only its cached hot keys are returned.
    """
    metadata = df.schema[column].metadata
    if _NOTE in metadata or df.isStreaming:
        return metadata.get(_NOTE, [])
    sample = df.select(column).sample(COUNTED_SHARE, seed=0).dropna()
    counts = sample.groupBy(column).agg(F.count("*").alias("_rows"))
    half_partition_rows = F.sum("_rows") / (2 * shuffle_partitions(df.sparkSession))
    threshold = counts.agg(
        F.greatest(half_partition_rows, F.lit(MIN_HOT_ROWS * COUNTED_SHARE))
    ).scalar()
    return sorted(
        row[column] for row in counts.filter(F.col("_rows") > threshold).collect()
    )


def note_hot_keys(
    df: DataFrame, column: str, keys: Sequence | None = None
) -> DataFrame:
    """Cache a column's hot keys in its metadata, detecting them unless ``keys`` is given.

    Column metadata survives filters and deduplication, so a cheap scan of a stored table can supply
    the hot keys for a derived DataFrame that would otherwise be computed twice.
    """
    hot_values = hot_keys(df, column) if keys is None else list(keys)
    return df.withMetadata(column, {_NOTE: hot_values})


def has_hot_key_metadata(df: DataFrame, column: str) -> bool:
    """Return whether the column has hot key metadata, even if the list is empty."""
    return _NOTE in df.schema[column].metadata


def drop_hot_key_metadata(df: DataFrame, column: str) -> DataFrame:
    """Remove hot key metadata so that it does not end up in the schema of a stored table."""
    return df.withMetadata(column, {}) if has_hot_key_metadata(df, column) else df
