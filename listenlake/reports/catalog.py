"""How songs and artists are received."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.columns import most_frequent_value
from listenlake.functions.measures import action_counts, is_action, seconds_played
from listenlake.functions.numbers import capped_ratio
from listenlake.functions.times import month_start
from listenlake.operators.dimensions import with_song
from listenlake.operators.events import event_date, filter_plays
from listenlake.operators.joins import lookup, with_group_total
from listenlake.sources.workspace import materialize


def song_engagement(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute plays, skips, likes, listeners, repeat listeners and mean completion per song."""
    completion = F.when(is_action("play"), capped_ratio("listened_sec", "duration_sec"))
    plays = F.sum("plays")
    skips = F.sum("skips")
    likes = F.sum("likes")
    return (
        with_song(events, songs, "duration_sec")
        .groupBy("song_id", "user_id")
        .agg(
            *action_counts("play", "skip", "like"),
            F.sum(completion).alias("completed"),
            F.count(completion).alias("measured"),
        )
        .groupBy("song_id")
        .agg(
            plays.alias("plays"),
            skips.alias("skips"),
            likes.alias("likes"),
            F.count_if(F.col("plays") >= 1).alias("listeners"),
            F.count_if(F.col("plays") >= 2).alias("repeat_listeners"),
            F.try_divide(skips, plays).alias("skip_rate"),
            F.try_divide(likes, plays).alias("like_rate"),
            F.try_divide(F.sum("completed"), F.sum("measured")).alias(
                "mean_completion"
            ),
        )
    )


def artist_monthly_audience(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute plays, listeners, new listeners and share of listening time per artist and month."""
    first_month = F.min("month_start").over(Window.partitionBy("artist_id", "user_id"))
    monthly_stats = (
        with_song(filter_plays(events), songs, "artist_id", how="inner")
        .groupBy("artist_id", "user_id", month_start("event_ts").alias("month_start"))
        .agg(F.count("*").alias("plays"), seconds_played())
        .withColumn("is_new", F.col("month_start") == first_month)
        .groupBy("artist_id", "month_start")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").alias("listeners"),
            F.count_if("is_new").alias("new_listeners"),
            F.sum("seconds_played").alias("seconds_played"),
        )
    )
    return (
        materialize(monthly_stats, "monthly-artists")
        .transform(with_group_total, ["month_start"], "seconds_played", "all_seconds")
        .select(
            *monthly_stats.columns,
            F.try_divide("seconds_played", "all_seconds").alias("time_share"),
        )
    )


def artist_fan_funnel(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count users at each stage of an artist's funnel: play, like, then play on a later date.

    A like qualifies if it is at or after the user's first play of the artist. Checking each date's
    last like is sufficient, so the window runs over daily aggregates rather than raw events.
    """
    event_ts = F.col("event_ts")
    day = F.col("event_date")
    listener_keys = ["artist_id", "user_id"]
    plays_and_likes = events.filter(is_action("play") | is_action("like"))
    return (
        with_song(plays_and_likes, songs, "artist_id", how="inner")
        .groupBy(*listener_keys, event_date())
        .agg(
            F.min(F.when(is_action("play"), event_ts)).alias("first_play"),
            F.max(F.when(is_action("like"), event_ts)).alias("last_like"),
        )
        .withColumn(
            "since", F.min("first_play").over(Window.partitionBy(*listener_keys))
        )
        .dropna(subset="since")
        .groupBy(*listener_keys)
        .agg(
            F.min(F.when(F.col("last_like") >= F.col("since"), day)).alias("liked_on"),
            F.to_date(F.max("first_play")).alias("last_played_on"),
        )
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("listeners"),
            F.count("liked_on").alias("likers"),
            F.count_if(F.col("last_played_on") > F.col("liked_on")).alias("fans"),
        )
        .withColumn("conversion", F.col("fans") / F.col("listeners"))
    )


def artist_payout_shares(
    events: DataFrame, songs: DataFrame, min_seconds: int = 30
) -> DataFrame:
    """Compute each artist's monthly royalty share from plays lasting at least ``min_seconds``.

    ``pooled_share`` (pro rata) weights these plays equally. ``listener_share`` (user-centric)
    weights listeners equally and splits each listener's weight among the artists they played,
    which limits the impact of an account that loops a song.
    """
    paid_plays = filter_plays(events).filter(F.col("listened_sec") >= min_seconds)
    user_artist_plays = (
        with_song(paid_plays, songs, "artist_id", how="inner")
        .groupBy("user_id", month_start("event_ts").alias("month_start"), "artist_id")
        .count()
    )
    monthly_stats = materialize(
        materialize(user_artist_plays, "paid-plays")
        .transform(with_group_total, ["user_id", "month_start"], "count", "own_plays")
        .groupBy("artist_id", "month_start")
        .agg(
            F.sum("count").alias("paid_plays"),
            F.sum(F.col("count") / F.col("own_plays")).alias("listeners"),
        ),
        "payouts",
    )
    monthly_totals = monthly_stats.groupBy("month_start").agg(
        F.sum("paid_plays").alias("all_plays"),
        F.sum("listeners").alias("all_listeners"),
    )
    return lookup(monthly_stats, monthly_totals, "month_start").select(
        "artist_id",
        "month_start",
        "paid_plays",
        (F.col("paid_plays") / F.col("all_plays")).alias("pooled_share"),
        (F.col("listeners") / F.col("all_listeners")).alias("listener_share"),
    )


def catalog_coverage(
    artists: DataFrame, songs: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute song counts by length, total duration, unplayed songs and main genre per artist."""
    played_songs = (
        filter_plays(events).select("song_id", F.lit(True).alias("played")).distinct()
    )
    measures = {
        "song_count": F.count("*"),
        **{
            f"{category.lower()}_songs": F.count_if(
                F.col("length_category") == category
            )
            for category in ("Short", "Standard", "Long")
        },
        "total_duration_sec": F.sum("duration_sec"),
        "unplayed_songs": F.count_if(F.col("played").isNull()),
    }
    catalog_stats = (
        songs.filter(F.col("song_id").isNotNull())
        .join(played_songs, "song_id", "left")
        .groupBy("artist_id", "genre")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .groupBy("artist_id")
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            most_frequent_value("genre", "song_count").alias("main_genre"),
        )
    )
    return artists.join(catalog_stats, "artist_id", "left").select(
        "artist_id",
        "country",
        *[F.zeroifnull(name).alias(name) for name in measures],
        "main_genre",
    )
