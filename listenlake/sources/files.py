"""Readers and writers for CSV and Parquet files."""

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType

from listenlake.functions.columns import named
from listenlake.sources.storage import Location

Schema = StructType | str


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    multi_line: bool = False,
    string_columns: Collection[str] = (),
) -> DataFrame:
    """Read CSV with a header, preserving whitespace and treating empty fields as null.

    Without ``schema``, ``string_columns`` are read as strings and any other column types are
    inferred, which costs an extra scan. With ``schema``, a mismatched header raises an error
    instead of silently misaligning columns. ``multi_line`` allows line breaks in quoted fields,
    but each file is then read by a single task.
    """
    reader = spark.read.options(header=True, multiLine=multi_line)
    if schema is None:
        raw_df = reader.csv(path)
        if all(name.lower() in string_columns for name in raw_df.columns):
            return raw_df
        field_pairs = zip(raw_df.schema, reader.csv(path, inferSchema=True).schema)
        fields = [
            raw if raw.name.lower() in string_columns else inferred
            for raw, inferred in field_pairs
        ]
        return reader.csv(path, schema=StructType(fields))
    return reader.csv(path, schema=schema, enforceSchema=False)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder, preserving the surrounding whitespace that Spark trims by default."""
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet table. Passing ``schema`` skips the inference job and allows empty tables."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def parquet_options(df: DataFrame) -> dict[str, str]:
    """Return writer options that disable dictionary encoding for high-cardinality columns."""
    return {
        f"parquet.enable.dictionary#{field.name}": "false"
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
        or field.name.endswith(("event_id", "message_id"))
    }


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer in overwrite mode with the Parquet options applied."""
    return df.write.mode("overwrite").options(**parquet_options(df))


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a whole Parquet table and return a DataFrame that reads it back."""
    if partition_by is None:
        parquet_writer(df).parquet(path)
        return read_parquet(df.sparkSession, path, df.schema)
    write_partitions(
        rebalance_for_write(df, partition_by), path, partition_by, "static"
    )
    return read_parquet(df.sparkSession, path, df.schema).select(
        *map(named, df.columns)
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite the partitions present in ``df`` and leave the others untouched."""
    write_partitions(
        rebalance_for_write(df, partition_by), path, partition_by, "dynamic"
    )


def rebalance_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance so that small partitions get one file and large ones are split across tasks."""
    return df.hint("rebalance", partition_by)


def write_partitions(
    df: DataFrame, path: str, partition_by: str, mode: Literal["static", "dynamic"]
) -> None:
    """Overwrite all partitions (static) or only those in ``df`` (dynamic), without a shuffle."""
    writer = parquet_writer(df).option("partitionOverwriteMode", mode)
    writer.parquet(path, partitionBy=partition_by)


def list_partition_folders(
    spark: SparkSession, path: str, partition_by: str
) -> list[str]:
    """Return the sorted names of a table's partition folders."""
    names = Location(spark, path).children()
    return [name for name in names if name.startswith(f"{partition_by}=")]


def read_partitions(
    spark: SparkSession, path: str, folders: Sequence[str], schema: Schema
) -> DataFrame:
    """Read the given partition folders without listing the files in other partitions."""
    reader = spark.read.schema(schema)
    if folders:
        reader = reader.option("basePath", path)
    return reader.parquet(*[f"{path}/{folder}" for folder in folders])
