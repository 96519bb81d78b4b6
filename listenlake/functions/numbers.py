"""Numeric conversions that return null for invalid input, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from listenlake.functions.columns import ColumnOrName

_INTEGER_PART_PATTERN = r"\A\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z"


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse a signed integer, truncating any fraction. Return null on invalid text or overflow."""
    # A failed cast throws internally, which is slow, so null out non-matching text first.
    return F.nullif(
        F.regexp_extract(text, _INTEGER_PART_PATTERN, 1), F.lit("")
    ).try_cast(data_type)


def capped_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio capped at 1, or null if either input is null or ``denominator`` is 0."""
    ratio = F.try_divide(numerator, denominator)
    return F.when(ratio > 1, 1.0).otherwise(ratio)


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Compute the Jaccard similarity (intersection over union) of two sets."""
    return intersection_size / (size_a + size_b - intersection_size)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))
