"""Date spines. These tables have one row per day, regardless of event volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_range(df: DataFrame, column: str) -> DataFrame:
    """Return every date between the minimum and maximum of ``column``, inclusive."""
    dates = df.agg(F.sequence(F.min(column), F.max(column)).alias(column))
    return dates.select(F.explode(column).alias(column))


def with_quiet_days(daily: DataFrame, column: str = "event_date") -> DataFrame:
    """Zero-fill missing dates in a table of daily counts."""
    count_columns = [name for name in daily.columns if name != column]
    gap_end = F.date_sub(F.lead(column).over(Window.orderBy(column)), 1)
    return (
        daily.withColumn("_through", F.coalesce(gap_end, column))
        .withColumn("_day", F.explode(F.sequence(column, "_through")))
        .select(
            F.col("_day").alias(column),
            *[
                F.when(F.col("_day") == daily[column], F.col(name))
                .otherwise(0)
                .alias(name)
                for name in count_columns
            ],
        )
    )
