"""Leave-one-out genre inference: predict a song's genre without using its own tag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.columns import most_frequent_value
from listenlake.models.neighbours import song_neighbours
from listenlake.operators.joins import lookup
from listenlake.sources.workspace import materialize

# Vote weights by evidence source. Each source contributes weight * sqrt(evidence) to a genre.
ARTIST_WEIGHT = 1.0
LISTENING_WEIGHT = 0.6
CATALOG_WEIGHT = 1e-9

# Smoothing term that reserves votes for unseen genres, to avoid overconfidence on sparse evidence.
DOUBT = 0.5


def infer_genres(songs: DataFrame, events: DataFrame) -> DataFrame:
    """Predict each song's genre with a confidence score, for filling in or validating tags.

    Weighted votes come from the artist's other songs, from songs played directly before or after
    this one, and from the whole catalog as a fallback. The song's own tag is excluded from every
    count, so it cannot leak into its prediction.
    """
    catalog = materialize(
        songs.filter(F.col("song_id").isNotNull()).select(
            "song_id", "artist_id", F.nullif("genre", F.lit("")).alias("known_genre")
        ),
        "tags",
    )
    neighbour_tags = catalog.select(
        F.col("song_id").alias("neighbour"), F.col("known_genre").alias("genre")
    )
    listening_evidence = (
        lookup(song_neighbours(events), neighbour_tags.dropna(), "neighbour", "inner")
        .groupBy("song_id", "genre")
        .agg(F.sum("listeners").alias("evidence"))
    )

    def compute_votes(evidence: DataFrame, weight: float) -> DataFrame:
        return evidence.select(
            "song_id", "genre", (weight * F.sqrt("evidence")).alias("votes")
        )

    predictions = (
        compute_votes(listening_evidence, LISTENING_WEIGHT)
        .union(compute_votes(_leave_one_out_artist_genres(catalog), ARTIST_WEIGHT))
        .union(compute_votes(_leave_one_out_top_genre(catalog), CATALOG_WEIGHT))
        .groupBy("song_id", "genre")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("song_id")
        .agg(
            most_frequent_value("genre", "votes").alias("predicted_genre"),
            (F.max("votes") / (F.sum("votes") + DOUBT)).alias("confidence"),
        )
    )
    return (
        catalog.join(predictions, "song_id", "left")
        .select("song_id", "known_genre", "predicted_genre", "confidence")
        .fillna({"confidence": 0.0})
    )


def _count_genre_tags(catalog: DataFrame, *group_keys: str) -> DataFrame:
    tagged_songs = catalog.filter(F.col("known_genre").isNotNull())
    return tagged_songs.groupBy(*group_keys, F.col("known_genre").alias("genre")).agg(
        F.count("*").alias("songs")
    )


def _leave_one_out_counts(counts: DataFrame) -> DataFrame:
    own_tag_count = F.col("genre").eqNullSafe(F.col("known_genre")).cast("long")
    return counts.withColumn("evidence", F.col("songs") - own_tag_count).filter(
        "evidence > 0"
    )


def _leave_one_out_artist_genres(catalog: DataFrame) -> DataFrame:
    """For each song, count the artist's other songs by genre."""
    counts = _count_genre_tags(catalog, "artist_id")
    return _leave_one_out_counts(lookup(catalog, counts, "artist_id", "inner"))


def _leave_one_out_top_genre(catalog: DataFrame) -> DataFrame:
    """For each song, return the most frequent genre among all other songs.

    Excluding a song lowers at most one genre's count, so only the top two genres are candidates.
    """
    top_genres = _count_genre_tags(catalog).orderBy(F.desc("songs"), "genre").limit(2)
    candidates = top_genres.agg(F.collect_list(F.struct("genre", "songs"))).scalar()
    return (
        catalog.withColumn("leaders", candidates)
        .select("song_id", "known_genre", F.inline("leaders"))
        .transform(_leave_one_out_counts)
        .groupBy("song_id")
        .agg(most_frequent_value("genre", "evidence"), F.max("evidence"))
        .toDF("song_id", "genre", "evidence")
    )
