"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from listenlake.sources.files import read_parquet


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_parquet(spark, f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training: ``item_id`` and ``text``."""
    return read_parquet(spark, f"{data_dir}/benchmark.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged chat turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return read_parquet(spark, f"{data_dir}/conversations.parquet")
