"""Co-occurrence graph of consecutively played songs, used as input by several models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.measures import count_listeners
from listenlake.operators.sequences import song_changes
from listenlake.sources.workspace import materialize


def song_neighbours(events: DataFrame) -> DataFrame:
    """Count the ``listeners`` who played each ``song_id`` and ``neighbour`` consecutively.

    Counting users rather than plays prevents one high-volume account from inflating an edge weight.
    """
    return symmetrize_pairs(materialize(neighbour_pairs(events), "neighbours"))


def neighbour_pairs(events: DataFrame) -> DataFrame:
    """Count listeners per unordered pair of consecutive songs, with the smaller ID as ``song_id``."""
    endpoints = ("from_song_id", "to_song_id")
    return (
        song_changes(events)
        .groupBy(
            F.least(*endpoints).alias("song_id"),
            F.greatest(*endpoints).alias("neighbour"),
        )
        .agg(count_listeners())
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Union materialized ``pairs`` with a copy that has the first two columns swapped."""
    src, dst, *other_columns = pairs.columns
    return pairs.union(pairs.select(dst, src, *other_columns))
