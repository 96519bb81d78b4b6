"""Rankings of songs and artists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.measures import action_counts, count_listeners
from listenlake.functions.times import week_start
from listenlake.operators.cleaning import UNKNOWN_COUNTRY
from listenlake.operators.dimensions import with_song, with_user
from listenlake.operators.events import event_date, max_date_subquery, filter_plays
from listenlake.operators.joins import lookup
from listenlake.operators.ranking import top_k
from listenlake.operators.running import (
    with_range_blocks,
    with_running_aggregates,
    sum_before,
)
from listenlake.sources.workspace import materialize

CHART_SIZE = 10


def daily_song_chart(
    events: DataFrame, songs: DataFrame, size: int = CHART_SIZE
) -> DataFrame:
    """Return each day's most played songs, joining the song dimension after ranking."""
    daily_counts = (
        filter_plays(events)
        .groupBy(event_date(), "song_id")
        .agg(F.count("*").alias("plays"), count_listeners())
    )
    order_by = [F.desc("plays"), F.desc("listeners"), F.asc("song_id")]
    return (
        top_k(daily_counts, ["event_date"], order_by, size)
        .transform(with_song, songs, "song_title", "artist_name")
        .select(
            "event_date",
            "position",
            "song_id",
            "song_title",
            "artist_name",
            "plays",
            "listeners",
        )
    )


def weekly_artist_chart(
    events: DataFrame, songs: DataFrame, users: DataFrame, size: int = CHART_SIZE
) -> DataFrame:
    """Return each country's top artists by weekly listeners, with their previous week's rank.

    The previous rank may be far outside the chart. It is computed by counting higher-ranked
    artists, which avoids sorting all the artists of a large country in a single task.
    """
    chart_keys = ["week_start", "user_country"]
    entry_keys = [*chart_keys, "artist_id"]
    sort_key = F.struct(
        (-F.col("listeners")).alias("by_listeners"),
        (-F.col("plays")).alias("by_plays"),
        "artist_id",
    )
    weekly_counts = materialize(
        with_song(filter_plays(events), songs, "artist_id", how="inner")
        .groupBy(week_start("event_ts").alias("week_start"), "user_id", "artist_id")
        .agg(F.count("*").alias("plays"))
        .transform(with_user, users, "user_country")
        .fillna({"user_country": UNKNOWN_COUNTRY})
        .groupBy(*entry_keys)
        .agg(F.count("*").alias("listeners"), F.sum("plays").alias("plays")),
        "weekly-artists",
    )
    chart = top_k(weekly_counts, chart_keys, [sort_key], size)
    previous_week = weekly_counts.withColumn("week_start", F.date_add("week_start", 7))
    charted_sort_keys = previous_week.join(chart, entry_keys, "left_semi").select(
        *entry_keys, sort_key.alias("own")
    )
    all_sort_keys = previous_week.select(*chart_keys, sort_key.alias("rival"))
    previous_positions = (
        lookup(all_sort_keys, charted_sort_keys, chart_keys, "inner")
        .filter(F.col("rival") <= F.col("own"))
        .groupBy(*entry_keys)
        .agg(F.count("*").alias("previous_position"))
    )
    return chart.join(previous_positions, entry_keys, "left").select(
        *chart_keys, "position", "artist_id", "listeners", "plays", "previous_position"
    )


def listener_top_artists(
    events: DataFrame, songs: DataFrame, size: int = 5
) -> DataFrame:
    """Return each user's most played artists and the user's relative rank among their listeners.

    ``top_share`` is the share of the artist's listeners with at least as many plays. It is
    computed from a histogram of play counts to avoid sorting all listeners of a popular artist.
    """
    user_artist_plays = materialize(
        with_song(filter_plays(events), songs, "artist_id", how="inner")
        .groupBy("user_id", "artist_id")
        .agg(F.count("*").alias("plays")),
        "artist-plays",
    )
    artist_window = Window.partitionBy("artist_id")
    cumulative_listeners = F.sum("count").over(artist_window.orderBy(F.desc("plays")))
    play_histogram = (
        user_artist_plays.groupBy("artist_id", "plays")
        .count()
        .withColumn(
            "top_share", cumulative_listeners / F.sum("count").over(artist_window)
        )
    )
    top_artists = top_k(
        user_artist_plays, ["user_id"], [F.desc("plays"), F.asc("artist_id")], size
    )
    return lookup(top_artists, play_histogram, ["artist_id", "plays"]).select(
        "user_id", "position", "artist_id", "plays", "top_share"
    )


def trending_songs(
    events: DataFrame,
    songs: DataFrame,
    days: int = 7,
    smoothing: int = 5,
    size: int = CHART_SIZE,
) -> DataFrame:
    """Return each genre's top songs by play growth between the last two periods of ``days`` days.

    ``smoothing`` is added to both counts so that low-volume songs do not dominate the ranking.
    """
    age_days = F.col("age")
    recent_plays = F.col("recent_plays")
    earlier_plays = F.col("earlier_plays")
    daily_counts = events.groupBy("song_id", event_date()).agg(*action_counts("play"))
    song_days = materialize(daily_counts, "song-days")
    return (
        song_days.withColumn(
            "age", F.datediff(max_date_subquery(song_days), "event_date")
        )
        .filter(age_days < 2 * days)
        .groupBy("song_id")
        .agg(
            F.sum(F.when(age_days < days, F.col("plays")).otherwise(0)).alias(
                "recent_plays"
            ),
            F.sum(F.when(age_days >= days, F.col("plays")).otherwise(0)).alias(
                "earlier_plays"
            ),
        )
        .filter(recent_plays > earlier_plays)
        .join(songs.select("song_id", "genre").dropna(), "song_id")
        .withColumn("growth", (recent_plays + smoothing) / (earlier_plays + smoothing))
        .transform(
            top_k,
            ["genre"],
            [F.desc("growth"), recent_plays.desc(), F.asc("song_id")],
            size,
        )
        .select("genre", "position", "song_id", recent_plays, earlier_plays, "growth")
    )


def play_concentration(
    events: DataFrame, head_percent: int = 50, middle_percent: int = 90
) -> DataFrame:
    """Rank all played songs, with their cumulative play share and tier: head, middle or tail."""
    order_by = ["descending_plays", "song_id"]
    song_counts = with_range_blocks(
        filter_plays(events)
        .groupBy("song_id")
        .agg(F.count("*").alias("plays"), (-F.count("*")).alias("descending_plays")),
        order_by,
    )
    total_plays = song_counts.agg(F.sum("plays")).scalar()
    ranked = with_running_aggregates(
        song_counts,
        [],
        F.col("block"),
        order_by,
        songs_ahead=sum_before(F.lit(1)),
        plays_ahead=sum_before("plays"),
    )
    preceding_plays = F.col("plays_ahead")
    tier = F.when(preceding_plays * 100 < total_plays * head_percent, "head").when(
        preceding_plays * 100 < total_plays * middle_percent, "middle"
    )
    return ranked.select(
        "song_id",
        "plays",
        (F.col("songs_ahead") + 1).alias("position"),
        ((preceding_plays + F.col("plays")) / total_plays).alias("cumulative_share"),
        tier.otherwise("tail").alias("tier"),
    )
