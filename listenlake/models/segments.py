"""Taste segments: listeners clustered by the genres they play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.columns import most_frequent_value
from listenlake.models.kmeans import k_means
from listenlake.operators.dimensions import with_song
from listenlake.operators.events import filter_plays
from listenlake.operators.joins import lookup, with_group_total
from listenlake.sources.workspace import materialize


def cluster_listeners(
    events: DataFrame, songs: DataFrame, k: int = 8, min_plays: int = 10
) -> DataFrame:
    """Assign users to ``k`` segments by k-means on each genre's share of their plays.

    Clusters are initialized from each user's top genre among the ``k`` most played, so results are
    deterministic. Each genre is a dimension; ``distance`` is the Euclidean distance to the centroid.
    """
    play_counts = materialize(
        with_song(
            filter_plays(events), songs.dropna(subset=["genre"]), "genre", how="inner"
        )
        .groupBy("user_id", "genre")
        .count(),
        "genre-plays",
    )
    shares = materialize(
        with_group_total(play_counts, ["user_id"], "count", "plays")
        .filter(F.col("plays") >= min_plays)
        .withColumn("share", F.col("count") / F.col("plays")),
        "tastes",
    )
    members = materialize(
        lookup(shares, _assign_clusters(shares, k), "user_id"), "segments"
    )
    return _with_centroid_distance(members)


def _assign_clusters(shares: DataFrame, k: int) -> DataFrame:
    top_genres = (
        shares.groupBy("genre")
        .sum("count")
        .orderBy(F.desc("sum(count)"), "genre")
        .take(k)
    )
    genres = F.lit([row.genre for row in top_genres]).cast("array<string>")
    genre_index = F.nullif(F.array_position(genres, F.col("genre")), F.lit(0)) - 1
    initial_assignments = (
        shares.withColumn("place", genre_index.cast("int"))
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.zeroifnull(most_frequent_value("place", "count")).alias("cluster_id"))
    )
    points = shares.select("user_id", "genre", "share").toDF("id", "axis", "value")
    return k_means(points, initial_assignments, k).withColumnRenamed("id", "user_id")


def _with_centroid_distance(members: DataFrame) -> DataFrame:
    """Compute each user's Euclidean distance to their centroid, with unplayed genres as zero."""
    sizes = members.groupBy("cluster_id").agg(
        F.count_distinct("user_id").alias("users")
    )
    centroids = lookup(
        members.groupBy("cluster_id", "genre").sum("share"), sizes, "cluster_id"
    ).select(
        "cluster_id", "genre", (F.col("sum(share)") / F.col("users")).alias("mean")
    )
    mean = F.col("mean")
    norms = centroids.groupBy("cluster_id").agg(
        F.sum(mean**2).alias("norm"), F.count("*").alias("genres")
    )
    unplayed_squared_error = F.when(
        F.count("*") < F.col("genres"), F.col("norm") - F.sum(mean**2)
    )
    squared_distance = F.sum((F.col("share") - mean) ** 2) + F.greatest(
        unplayed_squared_error, F.lit(0.0)
    )
    return (
        lookup(members, lookup(centroids, norms, "cluster_id"), ["cluster_id", "genre"])
        .groupBy("user_id", "plays", "cluster_id", "norm", "genres")
        .agg(F.sqrt(squared_distance).alias("distance"))
        .drop("norm", "genres")
    )
