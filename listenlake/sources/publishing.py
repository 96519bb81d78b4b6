"""Replace a Parquet table so that a failure leaves the previous version readable.

New rows are written to a staging folder and then renamed into place. The previous version is never
deleted: it is archived under ``_replaced``, which readers ignore, and remains available for
rollback until a storage retention policy or its owner removes it.
"""

import posixpath
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from listenlake.functions.columns import named
from listenlake.sources.files import read_parquet, write_parquet
from listenlake.sources.storage import Location

REPLACED = "_replaced"


def version_history_path(path: str) -> str:
    """Return the folder where ``publish`` archives previous versions of the table at ``path``."""
    return _sibling_path(path, REPLACED)


def publish(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    verify: Callable[[DataFrame], None] = lambda staged: None,
) -> DataFrame:
    """Publish ``df`` as the table at ``path``, unless ``verify`` raises on the staged copy."""
    spark = df.sparkSession
    staging_path = _sibling_path(path, "_staged")
    verify(write_parquet(df, staging_path, partition_by))
    target = Location(spark, path)
    archive = Location(
        spark, f"{version_history_path(path)}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )
    if target.exists():
        target.move_to(archive)
    try:
        Location(spark, staging_path).move_to(target)
    finally:
        if archive.exists() and not target.exists():
            archive.move_to(target)
    return read_parquet(spark, path, df.schema).select(*map(named, df.columns))


def _sibling_path(path: str, folder: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, folder, name)
