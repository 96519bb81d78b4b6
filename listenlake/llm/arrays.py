"""Array expressions that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from listenlake.functions.columns import ColumnOrName


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``body`` to the result.

    Spark otherwise re-evaluates an expression for every element when a lambda references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with the associative function ``combine``.

    Each pass doubles the range that a running total covers. Appending the totals one by one would
    copy the array for every element.
    """

    def apply_scan_pass(totals: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            totals,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(totals, i - stride), x)
            ),
        )

    def scan(items: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), items, apply_scan_pass)

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Sort intervals and merge those that overlap or are adjacent."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        starts = F.filter(
            sorted_spans, lambda x, i: (i == 0) | (x["start"] > F.get(max_ends, i - 1))
        )
        ends = F.filter(
            max_ends,
            lambda end, i: F.coalesce(
                F.get(sorted_spans, i + 1)["start"] > end, F.lit(True)
            ),
        )
        return F.zip_with(starts["start"], ends, span)

    return let(
        F.sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge_sorted(sorted_spans, max_ends),
        ),
    )


def total_length(spans: ColumnOrName) -> Column:
    """Sum the lengths of the intervals, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
