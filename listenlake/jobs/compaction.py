"""Compact an arrival-ordered activity sink into a few files per event date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.operators.events import event_date
from listenlake.session import overridden
from listenlake.sources.files import read_parquet, write_partitions
from listenlake.sources.publishing import publish
from listenlake.sources.storage import Location

TARGET_FILE_BYTES = 256 * 1024 * 1024


class CompactionError(RuntimeError):
    """The compacted and landed row counts differ, so the table was not published."""


def land_by_arrival_date(raw_df: DataFrame, path: str) -> DataFrame:
    """Write raw activity unchanged, partitioned by UTC arrival date."""
    dated_df = raw_df.withColumn("received_date", F.to_date("received_at"))
    write_partitions(dated_df, path, "received_date", "static")
    return read_parquet(raw_df.sparkSession, path, dated_df.schema)


def compact_by_event_date(
    landed_df: DataFrame,
    landed_path: str,
    output_path: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Partition landed rows by event date, verify the row count, then overwrite ``output_path``.

    A small partition becomes one file. A large one is split across enough tasks and files to
    stay near ``target_file_bytes``, estimated from the average row size at ``landed_path``.
    """
    spark = landed_df.sparkSession
    expected_count = landed_df.count()
    landed_bytes = max(Location(spark, landed_path).size(), 1)
    file_size_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes),
        "spark.sql.files.maxRecordsPerFile": str(
            max(target_file_bytes * expected_count // landed_bytes, 1)
        ),
    }

    def verify_row_count(compacted_df: DataFrame) -> None:
        if (actual_count := compacted_df.count()) != expected_count:
            raise CompactionError(
                f"{actual_count} rows were compacted, but {expected_count} were landed"
            )

    with overridden(spark, file_size_conf):
        output_df = landed_df.drop("received_date").withColumn(
            "event_date", event_date()
        )
        return publish(output_df, output_path, "event_date", verify_row_count)


def describe_partitions(compacted_df: DataFrame) -> DataFrame:
    """Summarize the rows, distinct events, arrival dates and files of each event date partition."""
    file_stats = compacted_df.groupBy(
        "event_date",
        F.to_date("received_at").alias("received_date"),
        F.col("_metadata.file_path").alias("file"),
    ).agg(F.count("*").alias("rows"), F.max("received_at").alias("received_at"))
    # Aggregate separately, since multiple distinct counts in one aggregate expand every row.
    event_counts = compacted_df.groupBy("event_date").agg(
        F.count_distinct("event_id").alias("events")
    )
    return (
        file_stats.unionByName(event_counts, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.max("events").alias("distinct_events"),
            F.count_distinct("received_date").alias("arrival_days"),
            F.max("received_at").alias("last_received"),
            F.count_distinct("file").alias("file_count"),
        )
    )
