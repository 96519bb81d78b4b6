"""Build the song and user dimensions and join them to events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.columns import min_struct, named
from listenlake.functions.numbers import capped_ratio
from listenlake.functions.times import is_weekend
from listenlake.operators.cleaning import USER_ATTRIBUTES
from listenlake.operators.joins import lookup
from listenlake.operators.sessions import SESSION_GAP, sessionize
from listenlake.operators.sizing import stored_bytes
from listenlake.operators.skew import hot_keys, note_hot_keys

# Dimensions whose stored size exceeds this threshold use a shuffle hash join.
LARGE_DIMENSION_BYTES = 10 * 2**20


def song_dimension(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Add artist name and country to cleaned songs, leaving them null for unknown artists."""
    artist_details = artists.select(
        "artist_id",
        "artist_name",
        F.col("country").alias("artist_country"),
        F.lit(True).alias("artist_known"),
    )
    return lookup(songs, artist_details, "artist_id").select(
        *songs.columns,
        "artist_name",
        "artist_country",
        F.col("artist_known").isNotNull().alias("artist_known"),
    )


def user_dimension(users: DataFrame) -> DataFrame:
    """Deduplicate users by id to prevent join fan-out, and add a ``source_rows`` count."""
    columns = [*USER_ATTRIBUTES, "first_name", "last_name", "user_segment"]
    return (
        users.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(min_struct(columns).alias("user"), F.count("*").alias("source_rows"))
        .select("user_id", *[f"user.{name}" for name in columns], "source_rows")
    )


def hint_hash_join(dimension: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint if the dimension is large.

    A sort-merge join would sort all rows of a hot key in a single task.
    """
    is_large = stored_bytes(dimension) > LARGE_DIMENSION_BYTES
    return dimension.hint("shuffle_hash") if is_large else dimension


def with_song(
    rows: DataFrame, songs: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join ``columns`` from ``songs``, which must have one row per ``song_id``."""
    return lookup(
        rows, hint_hash_join(songs.select("song_id", *columns)), "song_id", how
    )


def with_user(
    rows: DataFrame, users: DataFrame, *columns: str, partitioned_by_user: bool = False
) -> DataFrame:
    """Join ``columns`` from the user dimension, with ``country`` renamed to ``user_country``.

    Set ``partitioned_by_user`` to avoid reshuffling rows that are already partitioned by user.
    """
    user_dim = users.withColumnRenamed("country", "user_country").select(
        "user_id", *columns
    )
    if partitioned_by_user:
        return rows.join(user_dim, "user_id", "left").select(
            *map(named, rows.columns), *columns
        )
    return lookup(rows, hint_hash_join(user_dim), "user_id")


def join_song_user_session(
    events: DataFrame, songs: DataFrame, users: DataFrame, gap: str = SESSION_GAP
) -> DataFrame:
    """Sessionize events and join the song and user dimensions, keeping one row per event.

    The wide song columns are joined last, so they are never shuffled with the events.
    """
    song_columns = [name for name in songs.columns if name != "song_id"]
    hot_user_ids = hot_keys(events, "user_id")
    sessionized = sessionize(note_hot_keys(events, "user_id", hot_user_ids), gap)
    events_with_users = with_user(
        sessionized,
        users,
        "user_segment",
        "user_country",
        partitioned_by_user=not hot_user_ids,
    )
    return with_song(events_with_users, songs, *song_columns)


def enrich_events(joined_events: DataFrame) -> DataFrame:
    """Add calendar attributes and ``completion`` to events that include ``duration_sec``."""
    return joined_events.withColumns(
        {
            "event_date": F.to_date("event_ts"),
            "event_hour": F.hour("event_ts"),
            "is_weekend": is_weekend("event_ts"),
            "completion": capped_ratio("listened_sec", "duration_sec"),
        }
    )
