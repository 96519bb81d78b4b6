"""Listening volume by time period and by song and user attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.measures import action_counts, count_listeners, seconds_played
from listenlake.functions.text import country_to_market
from listenlake.functions.times import week_start
from listenlake.operators.dimensions import with_song, with_user
from listenlake.operators.events import event_date, filter_plays
from listenlake.operators.sizing import repartition_by_size

UNKNOWN_SEGMENT = "Unknown"
UNMATCHED = "Unmatched"


def _aggregate_activity(
    events: DataFrame, period: Column, by: Sequence[str]
) -> DataFrame:
    """Aggregate activity metrics by period and the ``by`` columns.

    An exact distinct count holds every listener of every group in memory, so the rows are
    repartitioned first to keep tasks small.
    """
    measure_cols = [
        name for name in ("user_id", "action", "listened_sec") if name not in by
    ]
    projected = events.select(period, *by, *measure_cols)
    group_cols = projected.columns[: 1 + len(by)]
    partitioned = repartition_by_size(projected, *group_cols, "user_id")
    return partitioned.groupBy(*group_cols).agg(
        *action_counts(), count_listeners(), seconds_played()
    )


def daily_activity(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate action counts, distinct listeners and seconds played per UTC day and group."""
    return _aggregate_activity(events, event_date(), by)


def weekly_activity(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate action counts, distinct listeners and seconds played per week and group.

    Weeks start on Monday. Computed from events because daily distinct counts are not additive.
    """
    return _aggregate_activity(events, week_start("event_ts").alias("week_start"), by)


def activity_cube(events: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Build an activity cube over genre, user segment and length category.

    ``rollup_level`` is the grouping ID, with bits 4, 2 and 1 set when the respective dimension is
    rolled up. Events are pre-aggregated to one row per user and dimension combination before the
    cube expands them into eight grouping sets.
    """
    dimension_cols = ["genre", "user_segment", "length_category"]
    count_cols = ["plays", "skips", "likes"]
    return (
        with_song(events, songs, "genre", "length_category")
        .groupBy("user_id", "genre", "length_category")
        .agg(*action_counts("play", "skip", "like"), seconds_played())
        .transform(with_user, users, "user_segment")
        .cube(*dimension_cols)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            *[F.sum(name).alias(name) for name in [*count_cols, "seconds_played"]],
            count_listeners(),
        )
        .select(
            "rollup_level", *dimension_cols, *count_cols, "listeners", "seconds_played"
        )
    )


def listening_heatmap(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count plays and listeners per user segment for all 168 hours of the week; Monday is day 1."""
    hour_of_week = F.weekday(F.to_date("event_ts")) * 24 + F.hour("event_ts")
    hourly_metrics = F.try_element_at("cells", "hour")
    return (
        filter_plays(events)
        .groupBy("user_id", hour_of_week.alias("hour"))
        .agg(F.count("*").alias("plays"))
        .transform(with_user, users, "user_segment")
        .fillna({"user_segment": UNKNOWN_SEGMENT})
        .groupBy("user_segment", "hour")
        .agg(
            F.struct(
                F.sum("plays").alias("plays"), F.count("*").alias("listeners")
            ).alias("cell")
        )
        .groupBy("user_segment")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "cell"))).alias("cells"),
            F.sum("cell.plays").alias("all_plays"),
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1))))
        .select(
            "user_segment",
            (F.floor(F.col("hour") / 24) + 1).cast("int").alias("day_of_week"),
            (F.col("hour") % 24).alias("event_hour"),
            F.zeroifnull(hourly_metrics["plays"]).alias("plays"),
            F.zeroifnull(hourly_metrics["listeners"]).alias("listeners"),
            (F.zeroifnull(hourly_metrics["plays"]) / F.col("all_plays")).alias("share"),
        )
    )


def domestic_listening(
    events: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate plays by listener market and artist market; ``songs`` is the song dimension."""
    user_markets = users.withColumn("country", country_to_market("country"))
    return (
        with_song(filter_plays(events), songs, "artist_country")
        .groupBy("user_id", "artist_country")
        .agg(F.count("*").alias("plays"))
        .transform(with_user, user_markets, "user_country")
        .fillna(UNMATCHED, ["user_country", "artist_country"])
        .groupBy(F.col("user_country").alias("listener_country"), "artist_country")
        .agg(F.sum("plays").alias("plays"), F.count("*").alias("listeners"))
        .withColumn(
            "share",
            F.col("plays")
            / F.sum("plays").over(Window.partitionBy("listener_country")),
        )
    )
