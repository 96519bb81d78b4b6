"""Song, artist and listener affinity, based only on listening behavior."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.operators.dimensions import with_song
from listenlake.operators.events import filter_plays
from listenlake.operators.graph import pagerank, with_components
from listenlake.operators.itemsets import frequent_itemsets
from listenlake.operators.joins import lookup
from listenlake.operators.sequences import transition_graph
from listenlake.operators.sessions import session_plays
from listenlake.operators.set_similarity import (
    nearest_sets,
    set_fingerprint,
    similar_sets,
)
from listenlake.sources.workspace import materialize


def similar_songs(events: DataFrame, k: int = 10, min_sessions: int = 2) -> DataFrame:
    """Return each song's ``k`` nearest neighbors by Jaccard similarity of their session sets."""
    song_sessions = materialize(
        session_plays(events).toDF("token", "id"), "song-sessions"
    )
    return nearest_sets(song_sessions, k, min_sessions).toDF(
        "song_id", "position", "similar_song_id", "shared_sessions", "similarity"
    )


def similar_listeners(
    events: DataFrame, threshold: float = 0.3, min_songs: int = 10
) -> DataFrame:
    """Return all user pairs whose played songs have a Jaccard similarity >= ``threshold``."""
    user_songs = (
        filter_plays(events).select("user_id", "song_id").toDF("id", "token").distinct()
    )
    return similar_sets(user_songs, threshold, min_size=min_songs).toDF(
        "user_a", "user_b", "shared_songs", "similarity"
    )


def song_influence_rank(
    events: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute PageRank for the played songs over the song-to-song transition graph."""
    songs, transitions = transition_graph(events)
    edges = transitions.withColumnsRenamed(
        {"from_song_id": "source", "to_song_id": "target"}
    )
    ranked = pagerank(songs.toDF("node"), edges, damping, iterations)
    return ranked.withColumnRenamed("node", "song_id")


def artist_communities(
    events: DataFrame, songs: DataFrame, threshold: float = 0.2, min_shared: int = 3
) -> DataFrame:
    """Find artist communities as connected components of the audience similarity graph.

    Artists with identical audiences (counted in ``twins``) of at least ``min_shared`` listeners
    form a clique. Only one representative per audience (``leader``) enters the similarity join,
    so the clique's edges are counted without being enumerated.
    """
    audiences = materialize(
        with_song(filter_plays(events), songs, "artist_id", how="inner")
        .select(F.col("artist_id").alias("id"), F.col("user_id").alias("token"))
        .distinct(),
        "audiences",
    )
    artists = audiences.groupBy("id").agg(
        F.count("*").alias("listeners"), set_fingerprint().alias("audience")
    )
    audience_groups = artists.groupBy("audience").agg(
        F.min("id").alias("leader"), F.count("*").alias("twins")
    )
    artists = materialize(
        lookup(artists, audience_groups, "audience").drop("audience"), "twins"
    )
    representatives = artists.filter(F.col("id") == F.col("leader")).select(
        "id", "twins"
    )
    pairs = similar_sets(
        lookup(audiences, representatives, "id", "left_semi"), threshold, min_shared
    )
    pairs = materialize(pairs.select("a", "b"), "artist-links")
    external_degrees = (
        pairs.union(pairs.select("b", "a"))
        .toDF("leader", "id")
        .transform(lookup, representatives, "id")
        .groupBy("leader")
        .agg(F.sum("twins").alias("outside"))
    )
    has_min_listeners = F.col("listeners") >= min_shared
    edges = pairs.union(artists.filter(has_min_listeners).select("id", "leader"))
    internal_degree = F.when(has_min_listeners, F.col("twins") - 1).otherwise(0)
    return lookup(
        with_components(artists, "id", edges), external_degrees, "leader"
    ).select(
        F.col("id").alias("artist_id"),
        "listeners",
        (F.zeroifnull("outside") + internal_degree).alias("links"),
        F.col("component").alias("community_id"),
        F.col("component_size").alias("community_size"),
    )


def frequent_artist_sets(
    events: DataFrame,
    songs: DataFrame,
    min_sessions: int = 10,
    min_support: float = 0.0001,
) -> DataFrame:
    """Mine frequent itemsets of artists played in the same session."""
    session_artists = materialize(
        with_song(session_plays(events), songs, "artist_id", how="inner")
        .select(F.col("session_key").alias("basket"), F.col("artist_id").alias("item"))
        .distinct(),
        "session-artists",
    )
    session_count = session_artists.select("basket").distinct().count()
    min_count = max(min_sessions, math.ceil(Fraction(str(min_support)) * session_count))
    return frequent_itemsets(session_artists, min_count).select(
        F.col("items").alias("artist_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("sessions"),
        (F.col("baskets") / session_count).alias("support"),
    )
