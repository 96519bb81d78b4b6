"""Daily activity per genre, refreshed incrementally from the event store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from listenlake.jobs.incremental import EventStore
from listenlake.operators.dimensions import with_song
from listenlake.reports.activity import daily_activity
from listenlake.sources.batch_tables import PartitionChange, PartitionedTable
from listenlake.sources.files import rebalance_for_write


class DailyTotals:
    """The materialized ``daily_activity`` report. Late events rewrite only their own dates."""

    _SCHEMA = (
        "genre string, plays bigint, pauses bigint, skips bigint, likes bigint, listeners bigint, "
        "seconds_played bigint, event_date date"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, self._SCHEMA, "event_date")

    def read(self) -> DataFrame:
        """Return one row per date and genre with events."""
        totals = self._table.read()
        return totals.select("event_date", *totals.drop("event_date").columns)

    def refresh(self, event_store: EventStore, songs: DataFrame) -> list[date]:
        """Recompute dates whose events changed since the last refresh, and return those dates.

        Each date is fully recomputed because distinct listener counts are not additive. Other
        dates keep the song genres that applied when they were last computed.
        """
        self._table.recover()
        pending_batches = sorted(
            set(event_store.table.applied.steps()) - set(self._table.applied.steps())
        )
        if not pending_batches:
            return []
        changed_dates = {
            day
            for batch_id in pending_batches
            for day in event_store.table.changed_by(batch_id)
        }
        dates = sorted(map(date.fromisoformat, changed_dates))
        totals = daily_activity(
            with_song(event_store.table.read(dates), songs, "genre"), ["genre"]
        )
        self._table.apply(
            pending_batches[-1],
            lambda: PartitionChange(rebalance_for_write(totals, "event_date"), dates),
        )
        for batch_id in pending_batches[:-1]:
            self._table.applied.record(batch_id)
        return dates
