"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the columns of ``docs``, including any extra ones. Every stage accepts nulls in
any column and duplicate rows, and returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.decontamination import drop_contaminated
from listenlake.llm.quality import drop_low_quality
from listenlake.llm.queries import build_standard_mix
from listenlake.llm.repeated_lines import drop_repeated_lines
from listenlake.llm.simhash import drop_near_duplicates
from listenlake.llm.tables import read_benchmark, read_documents
from listenlake.session import build_session
from listenlake.sources.publishing import publish
from listenlake.sources.workspace import AlternatingCheckpointer, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, drop documents left empty, and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix, with one row per document chunk in each slot of each shard."""
    return build_standard_mix(docs).texts(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each as Parquet in the shared directory.

    That directory holds at most one stage's input, intermediate tables and output at a time.
    """
    docs = read_documents(spark, sf_dir)
    checkpointer = AlternatingCheckpointer(spark, "corpus")
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build and write the training mix, keeping each shard sorted within a single file."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--out", required=True, help="replace this Parquet folder with the mix"
    )
    args = parser.parse_args(argv)
    shards = run(build_session("corpus-pipeline"), args.data).repartition("shard")
    publish(shards.sortWithinPartitions("shard", "slot", "position"), args.out)


if __name__ == "__main__":
    main()
