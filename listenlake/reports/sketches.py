"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions.measures import distinct_sketch
from listenlake.functions.text import normalize_text
from listenlake.functions.times import month_start, week_start
from listenlake.operators.dimensions import with_song
from listenlake.operators.events import event_date, filter_plays
from listenlake.operators.running import numbered


def daily_artist_summaries(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute an exact play count and a listener sketch per artist and day, to store for rollups."""
    return (
        with_song(filter_plays(events), songs, "artist_id", how="inner")
        .groupBy("artist_id", event_date())
        .agg(
            F.count("*").alias("plays"),
            distinct_sketch("user_id").alias("listener_sketch"),
        )
    )


def artist_listeners_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up the daily summaries into weekly and monthly play counts and listener estimates."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            get_period_start("event_date").alias("period_start"),
        )
        for grain, get_period_start in (("week", week_start), ("month", month_start))
    ]
    estimate = F.hll_sketch_estimate(F.hll_union_agg("listener_sketch"))
    return (
        summaries.select("*", F.inline(F.array(*periods)))
        .groupBy("artist_id", "grain", "period_start")
        .agg(F.sum("plays").alias("plays"), estimate.alias("listeners_estimate"))
    )


def listen_percentiles(
    events: DataFrame, songs: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate play and skip duration percentiles per genre, within ``1 / accuracy`` rank error."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "listened_sec", [p / 100 for p in percentiles], accuracy
    )
    return (
        events.filter(
            F.col("action").isin("play", "skip") & F.col("listened_sec").isNotNull()
        )
        .transform(with_song, songs, "genre")
        .groupBy("genre", "action")
        .agg(
            F.count("*").alias("event_count"),
            *[
                quantiles[index].alias(f"p{p}_sec")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def heavy_hitter_songs(
    raw_events: DataFrame, inverse_support: int = 1_000, merge_lanes: int = 64
) -> DataFrame:
    """Find songs with at least ``1 / inverse_support`` of all raw play rows, including duplicates.

    Each task builds a frequent-items sketch, so no input rows are shuffled. Estimates never
    undercount, and overcount by less than a third of the threshold. The sketches are merged in two
    stages because a single task could not merge the output of a million tasks.
    """
    max_items_tracked = F.lit(12 * inverse_support)

    def merge_sketches(sketches: DataFrame, *keys: Column) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("total_plays").alias("total_plays"),
        )

    partial_sketches = (
        raw_events.filter(
            F.col("song_id").isNotNull() & (normalize_text("action") == "play")
        )
        .withColumn("lane", F.spark_partition_id() % merge_lanes)
        .groupBy("lane")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("song_id"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total_plays"),
        )
    )
    top_songs = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    return (
        merge_sketches(partial_sketches, F.lit("all"))
        .select(F.inline(top_songs).alias("song_id", "plays_estimate"), "total_plays")
        .filter(F.col("plays_estimate") * inverse_support >= F.col("total_plays"))
    )


def genre_overlap(
    events: DataFrame, songs: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Estimate the size of the audience union and intersection for each pair of genres.

    Each genre's audience is aggregated into one theta sketch, so only the sketches are joined.
    """
    genre_sketches = (
        with_song(
            filter_plays(events), songs.dropna(subset=["genre"]), "genre", how="inner"
        )
        .groupBy("genre")
        .agg(F.theta_sketch_agg("user_id", precision_bits).alias("audience"))
        .transform(numbered, ["genre"], "number")
    )
    preceding_row_numbers = F.explode(F.sequence(F.lit(1), F.col("number") - 1)).alias(
        "number"
    )
    return (
        genre_sketches.filter(F.col("number") > 1)
        .select(
            F.col("genre").alias("genre_b"),
            F.col("audience").alias("other"),
            preceding_row_numbers,
        )
        .join(genre_sketches, "number")
        .select(
            F.col("genre").alias("genre_a"),
            "genre_b",
            F.theta_sketch_estimate(
                F.theta_union("audience", "other", precision_bits)
            ).alias("either_estimate"),
            F.theta_sketch_estimate(F.theta_intersection("audience", "other")).alias(
                "both"
            ),
        )
        .withColumn("both_estimate", F.least("both", "either_estimate"))
        .drop("both")
    )
