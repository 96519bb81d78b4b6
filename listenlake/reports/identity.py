"""Entity resolution for songs and artists that appear in the catalog under multiple ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.operators.graph import with_components
from listenlake.operators.joins import lookup
from listenlake.operators.spelling import one_edit_pairs
from listenlake.sources.workspace import materialize


def duplicate_recordings(songs: DataFrame, tolerance_sec: int = 2) -> DataFrame:
    """Map duplicate releases of a recording to a canonical id, the lowest song id among them.

    Songs with the same artist and title are clustered while consecutive durations differ by at
    most ``tolerance_sec``. Clustering runs over distinct durations rather than individual songs.
    """
    title_keys = ["artist_id", "title_key"]
    normalized_songs = songs.select(
        "song_id",
        "artist_id",
        F.replace(F.lower("song_title"), F.lit(" ")).alias("title_key"),
        "duration_sec",
    ).filter(F.col("song_id").isNotNull() & (F.col("title_key") != ""))
    duration_window = Window.partitionBy(*title_keys).orderBy("duration_sec")
    recording_window = Window.partitionBy(*title_keys, "recording")
    duration_gap = F.col("duration_sec") - F.lag("duration_sec").over(duration_window)
    recordings = (
        normalized_songs.groupBy(*title_keys, "duration_sec")
        .agg(F.min("song_id").alias("least_id"), F.count("*").alias("songs"))
        .withColumn("breaks_chain", duration_gap > tolerance_sec)
        .withColumn("recording", F.count_if("breaks_chain").over(duration_window))
        .withColumn("canonical_song_id", F.min("least_id").over(recording_window))
        .withColumn("copies", F.sum("songs").over(recording_window))
        .filter(F.col("copies") > 1)
    )
    return lookup(
        normalized_songs, recordings, [*title_keys, "duration_sec"], "inner"
    ).select("song_id", *title_keys, "canonical_song_id", "copies")


def artist_identity_clusters(artists: DataFrame, min_letters: int = 6) -> DataFrame:
    """Cluster each country's artists by transitively matching names within edit distance 1.

    Names are normalized to lowercase letters. Those shorter than ``min_letters`` are too ambiguous
    to match.
    """
    normalized_name = F.regexp_replace(F.lower("artist_name"), "[^a-z]", "")
    normalized_artists = materialize(
        artists.select(
            "artist_id",
            F.col("country").alias("scope"),
            F.coalesce(normalized_name, F.lit("")).alias("text"),
        ),
        "artist-names",
    )
    candidates = normalized_artists.filter(F.length("text") >= min_letters)
    distinct_names = candidates.groupBy("scope", "text").agg(
        F.min("artist_id").alias("id")
    )
    exact_matches = lookup(
        candidates, distinct_names.hint("merge"), ["scope", "text"]
    ).select("artist_id", "id")
    return with_components(
        normalized_artists,
        "artist_id",
        one_edit_pairs(distinct_names).union(exact_matches),
    ).select(
        "artist_id",
        F.col("text").alias("name_key"),
        F.col("component").alias("canonical_artist_id"),
        F.col("component_size").alias("cluster_size"),
    )
