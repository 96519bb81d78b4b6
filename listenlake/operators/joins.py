"""Joins that handle heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from listenlake.functions.columns import named
from listenlake.operators.running import (
    max_before,
    with_running_aggregates,
    with_hot_key_blocks,
)
from listenlake.operators.skew import hot_keys


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join skewed ``rows`` to a lookup ``table`` of any size that has few rows per key.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits skewed
    partitions across tasks. It only splits shuffles used exclusively by this join, which is not
    the case if the table was just deduplicated on the same key. Joining on a derived key forces a
    dedicated shuffle without changing the result. An integer key is replaced by its bitwise
    complement; for any other type, its hash is added as an extra join key.
    """
    first_key, *join_keys = [keys] if isinstance(keys, str) else keys
    key_types = [side.schema[first_key].dataType for side in (rows, table)]
    if all(isinstance(key_type, IntegralType) for key_type in key_types):
        derived_key = F.bitwise_not(first_key)
        table = table.withColumn("_key", derived_key).drop(first_key)
    elif key_types[0].simpleString() == key_types[1].simpleString():
        derived_key = F.hash(first_key)
        table = table.withColumn("_key", derived_key)
        join_keys.append(first_key)
    else:
        raise TypeError(
            f"the join key {first_key} has different types on the two sides"
        )
    joined = rows.withColumn("_key", derived_key).join(table, ["_key", *join_keys], how)
    added_columns = [
        name for name in joined.columns if name not in {*rows.columns, "_key"}
    ]
    return joined.select(*map(named, rows.columns + added_columns))


def with_group_total(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each group's sum of ``value``, avoiding the single task per group a window needs."""
    return lookup(df, df.groupBy(*keys).agg(F.sum(value).alias(name)), keys)


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, time_col: str, valid_from_col: str
) -> DataFrame:
    """Join each row to the latest version of its key with ``valid_from_col <= time_col``.

    A null ``valid_from_col`` means no lower bound. Rows and versions are unioned into one timeline
    per key, so the cost is the sum of their sizes rather than the product, as in a range join. Hot
    keys are processed in blocks of similar row count, regardless of the timestamp distribution.
    """
    hot_values = sorted({*hot_keys(rows, key), *hot_keys(versions, key)})
    attributes = [
        name for name in versions.columns if name not in (key, valid_from_col)
    ]
    valid_from = F.coalesce(
        valid_from_col, F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    )
    timeline = versions.select(
        key,
        valid_from.alias(time_col),
        F.lit(False).alias("_is_row"),
        F.struct(valid_from.alias(valid_from_col), *attributes).alias("_version"),
    ).unionByName(rows.withColumn("_is_row", F.lit(True)), allowMissingColumns=True)
    order, block = [time_col, "_is_row"], None
    if hot_values:
        timeline = with_hot_key_blocks(timeline, key, hot_values, order)
        block = F.col("_hot_block")
    versioned = with_running_aggregates(
        timeline, [key], block, order, in_force=max_before("_version")
    )
    return versioned.filter("_is_row").select(
        *rows.columns, *[F.col("in_force")[name].alias(name) for name in attributes]
    )
