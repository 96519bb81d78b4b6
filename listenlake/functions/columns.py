"""Helpers for naming, ordering and comparing columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def named(name: str) -> Column:
    """Reference a column by its literal name, since CSV headers may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def min_struct(column_names: Sequence[str]) -> Column:
    """Aggregate to the minimum row by ``column_names``, nulls last, as a struct of those fields."""
    fields = []
    for name in column_names:
        fields += [named(name).isNull().alias(f"{name}_is_null"), named(name)]
    return F.min(F.struct(*fields))


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rank"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]


def concat_true_flags(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true flags, in the given order."""
    return F.concat_ws(",", *[F.when(flag, name) for name, flag in flags.items()])


def pushdown_barrier(column: ColumnOrName) -> Column:
    """Wrap ``column`` in a generator to block predicate pushdown on it.

    A pushed-down filter duplicates the expression, so an expensive one would be evaluated twice.
    """
    return F.explode(F.array(column))
