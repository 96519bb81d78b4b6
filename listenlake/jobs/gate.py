"""A write-audit-publish data quality gate for daily activity batches.

A batch is all raw activity with the same UTC date of ``received_at``. It is one partition of the
``published`` or ``held`` table, which is staged, verified by row count, and committed with a single
rename. Both tables are therefore plain Parquet, readable at any time without exposing a partial
batch. The verdict is committed last, so the next run reprocesses an interrupted batch.
"""

import logging
import uuid
from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listenlake.functions.columns import concat_true_flags
from listenlake.operators.events import is_valid_event
from listenlake.operators.joins import lookup
from listenlake.sources.files import read_parquet, write_partitions
from listenlake.sources.publishing import REPLACED
from listenlake.sources.storage import Location
from listenlake.sources.tables import SCHEMAS
from listenlake.sources.workspace import materialize, scratch_scope

BATCH = "received_date"
PUBLISHED = "published"
HELD = "held"
VERDICTS = "verdicts"

_SCHEMAS = {
    PUBLISHED: SCHEMAS["user_activity"],
    HELD: f"{SCHEMAS['user_activity']}, failed_checks string",
    VERDICTS: (
        "row_count bigint, invalid_rows bigint, repeated_rows bigint, baseline_rows double, "
        "failed_checks string"
    ),
}

log = logging.getLogger(__name__)


class QualityThresholds(NamedTuple):
    """Data quality thresholds for a batch. A value equal to a threshold passes.

    Invalid and duplicate rows are percentages of the batch. Volume is a percentage of the median
    row count of the preceding ``baseline_batches`` batches, including quarantined ones.
    """

    max_invalid_percent: float = 10.0
    max_repeated_percent: float = 10.0
    min_volume_percent: float = 50.0
    baseline_batches: int = 7


def judge_batches(
    rows: DataFrame, earlier: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Compute the quality metrics and ``failed_checks`` for each batch in ``rows``.

    ``earlier`` provides the ``row_count`` of other batches, used only for the volume baseline.
    """
    is_valid = is_valid_event()
    row_count = F.col("row_count")
    baseline = F.col("baseline_rows")
    distinct_events = F.count_distinct(F.when(is_valid, F.col("event_id")))
    metrics = rows.groupBy(BATCH).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_if(is_valid)).alias("invalid_rows"),
        (F.count_if(is_valid) - distinct_events).alias("repeated_rows"),
    )
    baseline_window = Window.orderBy(BATCH).rowsBetween(-limits.baseline_batches, -1)
    failure_conditions = {
        "invalid": 100 * F.col("invalid_rows") > limits.max_invalid_percent * row_count,
        "repeats": 100 * F.col("repeated_rows")
        > limits.max_repeated_percent * row_count,
        "volume": 100 * row_count < limits.min_volume_percent * baseline,
    }
    return (
        metrics.unionByName(earlier.select(BATCH, row_count), allowMissingColumns=True)
        .withColumn("baseline_rows", F.percentile(row_count, 0.5).over(baseline_window))
        .dropna(subset="invalid_rows")
        .withColumn("failed_checks", concat_true_flags(failure_conditions))
    )


class ActivityQualityGate:
    """Manages a folder's ``published``, ``held`` and ``verdicts`` tables, one job at a time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: QualityThresholds = QualityThresholds(),
    ):
        self._spark = spark
        self._folder = folder
        self._limits = limits

    def read(self, table: str) -> DataFrame:
        """Read one of the three tables, including its ``received_date`` partition column."""
        return self._scan(table, f"{self._folder}/{table}")

    def report(self) -> DataFrame:
        """Return each batch's metrics, verdict, and published and quarantined row counts."""
        verdicts = self.read(VERDICTS)
        report = verdicts.select(BATCH, *verdicts.drop(BATCH).columns)
        for table in (PUBLISHED, HELD):
            report = report.join(
                self.read(table).groupBy(BATCH).count(), BATCH, "left"
            ).select(*report.columns, F.zeroifnull("count").alias(f"{table}_rows"))
        return report

    @scratch_scope()
    def admit(self, raw: DataFrame) -> list[date]:
        """Validate the new batches in ``raw``, which must hold full days, and return their dates.

        The valid rows of a passing batch are published unchanged. A failing batch is quarantined
        in full in ``held``. A batch that has grown since its verdict is revalidated, and its old
        version is moved under ``_replaced``. The scan count is independent of the batch count.
        """
        activity = raw.select(
            *_columns(PUBLISHED), F.to_date("received_at").alias(BATCH)
        )
        days = self._pending(activity)
        if not days:
            return []
        history = self.read(VERDICTS).filter(~F.col(BATCH).isin(days))
        verdicts = materialize(
            judge_batches(_filter_batches(activity, days), history, self._limits),
            VERDICTS,
        )
        published_counts, held_counts = {}, {}
        for verdict in verdicts.collect():
            if verdict.failed_checks:
                log.warning(
                    "holding back batch %s: %s", verdict[BATCH], verdict.failed_checks
                )
                held_counts[verdict[BATCH]] = verdict.row_count
            else:
                published_counts[verdict[BATCH]] = (
                    verdict.row_count - verdict.invalid_rows
                )
        activity_with_checks = lookup(
            activity, verdicts.select(BATCH, "failed_checks"), BATCH
        )
        staging_path = f"{self._folder}/_staged-{uuid.uuid4().hex}"
        remove_staging = Location(self._spark, staging_path).make_temporary_folder()
        try:
            self._stage(
                staging_path,
                PUBLISHED,
                activity.filter(is_valid_event()),
                published_counts,
            )
            self._stage(staging_path, HELD, activity_with_checks, held_counts)
            self._stage(staging_path, VERDICTS, verdicts, dict.fromkeys(days, 1))
            self._release(staging_path, days)
        finally:
            remove_staging()
        return days

    def _pending(self, activity: DataFrame) -> list[date]:
        row_counts = _count_rows_by_batch(activity)
        if None in row_counts:
            raise ValueError(
                f"{row_counts[None]} rows have no received_at and belong to no batch"
            )
        previous_counts = dict(self.read(VERDICTS).select(BATCH, "row_count").collect())
        if partial_days := [
            day
            for day, count in row_counts.items()
            if count < previous_counts.get(day, 0)
        ]:
            raise ValueError(
                f"batch {min(partial_days)} was judged with more rows; pass whole days"
            )
        return sorted(
            day
            for day, count in row_counts.items()
            if count != previous_counts.get(day)
        )

    def _stage(
        self, staging_path: str, table: str, rows: DataFrame, sizes: Mapping[date, int]
    ) -> None:
        """Write batches to staging. Activity lands in arrival order, so no shuffle is needed."""
        path = f"{staging_path}/{table}"
        write_partitions(
            _filter_batches(rows, sizes).select(*_columns(table), BATCH),
            path,
            BATCH,
            "static",
        )
        if _count_rows_by_batch(self._scan(table, path)) != {
            day: n for day, n in sizes.items() if n
        }:
            raise RuntimeError(
                f"the rows staged for {table} are not those that were checked"
            )

    def _release(self, staging_path: str, days: Collection[date]) -> None:
        source = Location(self._spark, staging_path)
        target = Location(self._spark, self._folder)
        archive_dir = f"{REPLACED}/{uuid.uuid4().hex}"
        for partition in (f"{BATCH}={day}" for day in days):
            # The verdict is the commit marker: archive the old one first and publish the new one last.
            for table in (VERDICTS, PUBLISHED, HELD):
                if (current := target / f"{table}/{partition}").exists():
                    current.move_to(target / f"{table}/{archive_dir}/{partition}")
            for table in (PUBLISHED, HELD, VERDICTS):
                if (staged := source / f"{table}/{partition}").exists():
                    staged.move_to(target / f"{table}/{partition}")

    def _scan(self, table: str, path: str) -> DataFrame:
        Location(self._spark, path).make_folder()
        return read_parquet(self._spark, path, f"{_SCHEMAS[table]}, {BATCH} date")


def _columns(table: str) -> list[str]:
    return StructType.fromDDL(_SCHEMAS[table]).names


def _count_rows_by_batch(rows: DataFrame) -> dict[date, int]:
    return dict(rows.groupBy(BATCH).count().collect())


def _filter_batches(rows: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter to the given batches. Unlike the IN list, the range predicate is pushed down."""
    if not days:
        return rows.filter(F.lit(False))
    return rows.filter(
        F.col(BATCH).between(min(days), max(days)) & F.col(BATCH).isin(*days)
    )
