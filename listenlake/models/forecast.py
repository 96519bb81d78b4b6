"""A week-ahead forecast of each genre's daily plays."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.measures import action_counts
from listenlake.operators.dimensions import with_song
from listenlake.operators.events import event_date

# Half-life of the exponential decay applied to plays when computing a genre's share.
SHARE_HALF_LIFE_DAYS = 7


def count_daily_genre_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count ``plays`` for each date and genre with events, including songs without a genre."""
    enriched_events = with_song(events, songs, "genre")
    return enriched_events.groupBy("genre", event_date()).agg(*action_counts("play"))


def forecast_genre_plays(daily_genre_plays: DataFrame, start: date) -> DataFrame:
    """Forecast plays for seven days from ``start``, with actuals and a previous-week baseline.

    The forecast is the product of the recent overall level, a weekday factor and the genre's recent
    share. The level and factors are medians, which makes them robust to holidays and outages.
    The input is scanned several times, so pass a materialized ``count_daily_genre_plays`` result.
    """
    daily = daily_genre_plays.filter(F.col("genre").isNotNull() & (F.col("plays") > 0))
    history = daily.filter(F.col("event_date") < F.lit(start))
    decay_weight = F.pow(
        0.5, F.datediff(F.lit(start), "event_date") / SHARE_HALF_LIFE_DAYS
    )
    weighted_plays = F.sum(F.col("plays") * decay_weight)
    forecast_dates = F.sequence(F.lit(start), F.lit(start + timedelta(6)))
    baseline = daily.withColumn("event_date", F.date_add("event_date", 7))
    return (
        history.groupBy("genre")
        .agg(weighted_plays.alias("recent"))
        .withColumn(
            "share", F.try_divide("recent", history.agg(weighted_plays).scalar())
        )
        .withColumn("event_date", F.explode(forecast_dates))
        .withColumn("weekday", F.weekday("event_date"))
        .join(_forecast_weekday_totals(history, start), "weekday", "left")
        .join(
            daily.withColumnRenamed("plays", "actual"), ["genre", "event_date"], "left"
        )
        .join(
            baseline.withColumnRenamed("plays", "baseline"),
            ["genre", "event_date"],
            "left",
        )
        .select(
            "genre",
            "event_date",
            F.zeroifnull("actual").alias("actual_plays"),
            F.zeroifnull("baseline").alias("baseline_plays"),
            F.zeroifnull(F.col("share") * F.col("expected")).alias("forecast_plays"),
        )
    )


def _forecast_weekday_totals(history: DataFrame, start: date) -> DataFrame:
    """Forecast total plays per weekday across genres, from history aggregated to one row per day."""
    date_range = history.agg(
        F.sequence(F.min("event_date"), F.lit(start - timedelta(1))).alias("days")
    )
    weeks_ago = F.floor((F.datediff(F.lit(start), "event_date") - 1) / 7)
    week_mean = F.avg("plays").over(Window.partitionBy("weeks_ago"))
    daily_totals = history.groupBy("event_date").agg(F.sum("plays").alias("plays"))
    weekday_stats = (
        date_range.select(F.explode("days").alias("event_date"))
        .join(daily_totals, "event_date", "left")
        .fillna({"plays": 0})
        .withColumn("weeks_ago", weeks_ago)
        .withColumn("relative", F.try_divide("plays", week_mean))
        .groupBy(F.weekday("event_date").alias("weekday"))
        .agg(
            F.median("relative").alias("factor"),
            F.min_by("plays", "weeks_ago").alias("latest"),
        )
    )
    level = weekday_stats.agg(F.median(F.try_divide("latest", "factor"))).scalar()
    return weekday_stats.select("weekday", (level * F.col("factor")).alias("expected"))
