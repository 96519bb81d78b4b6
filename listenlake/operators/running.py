"""Running aggregates over groups that are too large for one task.

A plain window sorts each group in a single task. Here a group is split into consecutive blocks.
Each block is aggregated to one row, a window over those rows computes each block's offset (the
aggregate of the preceding blocks), and the blocks are then processed independently.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.columns import ColumnOrName, named
from listenlake.sources.workspace import materialize


class RunningAggregate(NamedTuple):
    """An aggregate over the rows strictly before the current one, or strictly after it."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    value: ColumnOrName
    backward: bool = False

    def over(
        self, value: ColumnOrName, keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Return the aggregate of ``value`` as a plain window expression."""
        direction = F.desc if self.backward else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum over all preceding rows; 0 for the first row."""
    return RunningAggregate(
        F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), value
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum over all preceding rows.

    For a struct whose leading fields are the sort columns, this is the latest value.
    """
    return RunningAggregate(F.max, F.greatest, value)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Build a running minimum over all following rows."""
    return RunningAggregate(F.min, F.least, value, backward=True)


def hot_key_block(key: str, hot_values: Sequence, block: Column) -> Column | None:
    """Build a ``block`` argument for ``with_running_aggregates`` that splits only hot keys."""
    return F.when(F.col(key).isin(*hot_values), block) if hot_values else None


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column | None,
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by non-null ``keys`` in ascending ``order``.

    ``block`` must be non-decreasing in that order, such as the hour of a timestamp or the column
    added by ``with_range_blocks``. A group whose ``block`` values are all null is not split. If
    ``block`` is ``None``, no group is split.
    """
    if block is None:
        null_offset = F.lit(None)
        return df.withColumns(
            {
                name: agg.combine(null_offset, agg.over(agg.value, keys, order))
                for name, agg in aggregates.items()
            }
        )
    rows = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    block_totals = (
        rows.filter(F.col("_block").isNotNull())
        .groupBy(*block_keys)
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
    )
    block_offsets = block_totals.select(
        *block_keys,
        *[
            agg.over(name, keys, ["_block"]).alias(f"_{name}")
            for name, agg in aggregates.items()
        ],
    )
    return rows.join(block_offsets, block_keys, "left").select(
        *df.columns,
        *[
            agg.combine(
                F.col(f"_{name}"), agg.over(agg.value, block_keys, order)
            ).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def with_hot_key_blocks(
    df: DataFrame, key: str, hot_values: Sequence, order: Sequence[str]
) -> DataFrame:
    """Add ``_hot_block``: the id of a similarly sized range for hot keys, null for other keys.

    Rows that tie in ``order`` may fall into different blocks.
    """
    rows = materialize(df, "timeline")
    is_hot = F.col(key).isin(*hot_values).eqNullSafe(True)
    tiebreaker = F.xxhash64(*map(named, df.columns))
    hot_rows = with_range_blocks(
        rows.filter(is_hot), [key, *order, tiebreaker], "_hot_block"
    )
    return hot_rows.unionByName(rows.filter(~is_hot), allowMissingColumns=True)


def with_range_blocks(
    df: DataFrame, order: Sequence[ColumnOrName], name: str = "block"
) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as column ``name``.

    Ranges are similar in size regardless of the value distribution. Spark samples the data to
    choose the range bounds, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*order).withColumn(name, F.spark_partition_id())
    return materialize(partitioned, "ranges")


def numbered(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number in ascending ``order``, without a single-partition sort."""
    indexed = with_running_aggregates(
        with_range_blocks(df, order),
        [],
        F.col("block"),
        order,
        **{name: sum_before(F.lit(1))},
    )
    return indexed.withColumn(name, F.col(name) + 1).drop("block")
