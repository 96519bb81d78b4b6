"""Song embeddings for radio and similarity search."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.models.neighbours import symmetrize_pairs, neighbour_pairs
from listenlake.operators.events import filter_plays
from listenlake.operators.joins import lookup
from listenlake.operators.running import numbered
from listenlake.sources.workspace import (
    materialize,
    materialize_with_metrics,
    get_checkpoint_folder,
)

# Each iteration shuffles a context vector to every song block that needs it, so larger blocks
# shuffle less. Results are unaffected: random initialization depends only on the context blocks.
CORES_PER_SONG_BLOCK = 4


def train_song_embeddings(
    events: DataFrame, embedding_dim: int = 16, iterations: int = 6, seed: int = 7
) -> DataFrame:
    """Train L2-normalized embeddings with a high dot product for songs played close together.

    Implicit ALS factorizes the co-occurrence matrix of consecutively played songs. Unlike
    Word2Vec, ALS keeps its vectors partitioned, so the catalog need not fit on one machine.

    ``events`` is read in one job, after a scan for high-volume users unless they are already known.
    """
    spark = events.sparkSession
    play_counts = (
        filter_plays(events).groupBy("song_id").agg(F.count("*").alias("plays"))
    )
    counts = neighbour_pairs(events).unionByName(play_counts, allowMissingColumns=True)
    counts = materialize(counts, "song-counts")
    play_counts = counts.filter(F.col("neighbour").isNull()).select("song_id", "plays")
    # ALS requires 32-bit IDs, so assign the songs consecutive integers.
    songs, metrics = materialize_with_metrics(
        numbered(play_counts, ["song_id"], "id").withColumn(
            "id", F.col("id").cast("int")
        ),
        "song-numbers",
        songs=F.count("*"),
    )
    if not metrics["songs"]:
        return songs.select(
            "song_id", "plays", F.array().cast("array<float>").alias("embedding")
        )
    id_mapping = songs.select("song_id", "id")
    # ALS evaluates its input twice, so map the IDs and materialize the pairs before symmetrizing.
    pairs = materialize(
        counts.filter(F.col("neighbour").isNotNull())
        .transform(lookup, id_mapping, "song_id")
        .transform(lookup, id_mapping.toDF("neighbour", "context"), "neighbour")
        .select("id", "context", "listeners"),
        "numbered-neighbours",
    )
    ratings = (
        symmetrize_pairs(pairs).select(
            "id", "context", F.log1p("listeners").alias("strength")
        )
        # Add each song as its own context so that direct neighbours get similar embeddings.
        .union(id_mapping.select("id", "id", F.lit(1.0)))
    )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_folder(spark))
    num_blocks = spark.sparkContext.defaultParallelism
    model = ALS(
        userCol="context",
        itemCol="id",
        ratingCol="strength",
        implicitPrefs=True,
        alpha=20.0,
        rank=embedding_dim,
        maxIter=iterations,
        numUserBlocks=num_blocks,
        numItemBlocks=max(num_blocks // CORES_PER_SONG_BLOCK, 2),
        seed=seed,
    ).fit(ratings)
    l2_norm = F.sqrt(
        F.aggregate("features", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )
    unit_vector = F.transform(
        "features", lambda x: F.zeroifnull(F.try_divide(x, "length")).cast("float")
    )
    return (
        songs.join(model.itemFactors, "id")
        .withColumn("length", l2_norm)
        .select("song_id", "plays", unit_vector.alias("embedding"))
    )
