"""Helpers for reading shuffle metrics and physical plans from Spark's in-memory status stores."""

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle records written by its Spark jobs."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured work")
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    _wait_for_listener_bus(spark)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Spark evicts skipped stages early. They wrote no shuffle records, so they can be ignored.
    retained_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in retained_ids
    )


class PlanLog:
    """Track the physical plans of subsequent queries, intermediate writes and micro-batches."""

    def __init__(self, spark: SparkSession):
        _wait_for_listener_bus(spark)
        self._spark = spark
        self._store = spark._jsparkSession.sharedState().statusStore()
        self._seen = {execution.executionId() for execution in self._runs()}

    def new_plans(self) -> Iterator[str]:
        """Yield unseen plans. Call often, as Spark retains only the last 1,000 executions."""
        _wait_for_listener_bus(self._spark)
        for execution in self._runs():
            if execution.executionId() in self._seen:
                return
            self._seen.add(execution.executionId())
            # A late listener event for a completed execution leaves an entry without a plan.
            yield execution.physicalPlanDescription() or ""

    def _runs(self) -> Iterator:
        newest_first = self._store.executionsList().reverseIterator()
        while newest_first.hasNext():
            yield newest_first.next()


def _wait_for_listener_bus(spark: SparkSession) -> None:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
