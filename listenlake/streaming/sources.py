"""Streaming sources for Parquet and Kafka."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.times import to_utc
from listenlake.sources.files import Schema

# A message id packs the topic's position in the subscription, the partition and the offset.
_PARTITION_BITS, _OFFSET_BITS = 14, 44


def read_parquet_stream(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream messages from Kafka. Spark's Kafka connector must be on the classpath."""
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .options(**(options or {}))
        .load()
    )
    return kafka_messages(records, topics)


def kafka_messages(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka records to messages. Ids are stable as long as ``topics`` is append-only."""
    topic_index = F.array_position(F.lit(list(topics)), F.col("topic"))
    topic_partition = F.shiftleft(topic_index, _PARTITION_BITS) + F.col("partition")
    return records.select(
        (F.shiftleft(topic_partition, _OFFSET_BITS) + F.col("offset")).alias(
            "message_id"
        ),
        "topic",
        to_utc("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )
