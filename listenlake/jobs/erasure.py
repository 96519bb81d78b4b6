"""Delete user data from stored tables for erasure requests and underage accounts."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators.cleaning import MIN_AGE, coerce_int
from listenlake.operators.joins import lookup
from listenlake.session import run_concurrently
from listenlake.sources.batch_tables import PartitionChange, PartitionedTable
from listenlake.sources.files import rebalance_for_write, read_parquet, write_parquet
from listenlake.sources.publishing import version_history_path, publish
from listenlake.sources.storage import Location
from listenlake.sources.workspace import materialize, scratch_scope

# Rejected messages may be truncated or wrongly typed, so match the user id instead of parsing.
_USER_ID_PATTERN = r'"user_id"\s*:\s*"?(-?[0-9]+)'


def find_underage_users(raw_users: DataFrame) -> DataFrame:
    """Return the ids of users whose maximum reported age is non-negative and below ``MIN_AGE``.

    The user load rejects these accounts, but their activity events are still ingested.
    """
    max_ages = raw_users.groupBy("user_id").agg(F.max("age").alias("age"))
    return max_ages.filter(F.col("age").between(0, MIN_AGE - 1)).select("user_id")


def erase_users(table: PartitionedTable, request_id: str, users: DataFrame) -> None:
    """Delete the rows of ``users``, rewriting only the affected partitions.

    Earlier table versions and auxiliary tables are also rewritten. Each ``request_id`` is applied
    only once, so rows that arrive afterwards require a new request id.
    """

    def build_partition_change() -> PartitionChange:
        partitions = table.partitions_of(
            _join_on_user_id(table.read(), users, "left_semi")
        )
        retained_df = _join_on_user_id(table.read(partitions), users, "left_anti")
        return PartitionChange(
            rebalance_for_write(retained_df, table.partition_by), partitions
        )

    table.apply(f"erase-{request_id}", build_partition_change)
    _erase_from_copies(table.path, users)


def erase_from_table(path: str, request_id: str, users: DataFrame) -> None:
    """Delete users from any Parquet table with a ``user_id`` and at most one partition column.

    This covers the fact, warehouse, load, quality gate and streaming user state tables. In a
    dead-letter table, messages are deleted if their raw value references one of the users.
    """
    spark = users.sparkSession
    child_names = Location(spark, path).children()
    if "_spark_metadata" in child_names:
        raise ValueError(
            f"{path} is a stream's file sink, whose log forbids rewriting its files"
        )
    df = read_parquet(spark, path)
    if partition_col := next(
        (name.partition("=")[0] for name in child_names if "=" in name), None
    ):
        erase_users(
            PartitionedTable(spark, path, df.schema.toDDL(), partition_col),
            request_id,
            users,
        )
    else:
        publish(_join_on_user_id(df, users, "left_anti"), path)
        _erase_from_copies(path, users)


def _is_raw_messages(df: DataFrame) -> bool:
    return "user_id" not in df.columns and {"message_id", "value"} <= set(df.columns)


def _extract_user_id(df: DataFrame) -> Column:
    if _is_raw_messages(df):
        return F.regexp_extract("value", _USER_ID_PATTERN, 1)
    return F.col("user_id")


def _join_on_user_id(df: DataFrame, users: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on user id, casting first because staged exports store ids as strings."""
    user_ids = users.select(F.col("user_id").alias("_user")).distinct()
    keyed_df = coerce_int(
        df.withColumn("_user", _extract_user_id(df)), ["_user"], "bigint"
    )
    return lookup(keyed_df, user_ids, "_user", how).drop("_user")


def _erase_from_copies(path: str, users: DataFrame) -> None:
    """Delete users from hidden directories and old versions, in place to avoid leaving a copy."""
    spark = users.sparkSession

    @scratch_scope()
    def erase_from_dir(data_dir: str) -> None:
        df = read_parquet(spark, f"{data_dir}/*.parquet")
        has_user_ids = "user_id" in df.columns or _is_raw_messages(df)
        if has_user_ids and not _join_on_user_id(df, users, "left_semi").isEmpty():
            write_parquet(
                materialize(_join_on_user_id(df, users, "left_anti"), "erased"),
                data_dir,
            )

    hidden_dirs = [
        f"{path}/{name}"
        for name in Location(spark, path).folders()
        if name.startswith("_")
    ]
    roots = [*hidden_dirs, version_history_path(path)]
    run_concurrently(
        spark,
        erase_from_dir,
        [data_dir for root in roots for data_dir in _list_data_folders(spark, root)],
    )


def _list_data_folders(spark: SparkSession, path: str) -> Iterator[str]:
    location = Location(spark, path)
    subdirs = location.folders()
    if any(
        name.endswith(".parquet")
        for name in set(location.children()).difference(subdirs)
    ):
        yield path
    for name in subdirs:
        yield from _list_data_folders(spark, f"{path}/{name}")
