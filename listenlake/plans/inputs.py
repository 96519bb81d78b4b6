"""Raw and cleaned input tables used by the queries."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators import dimensions
from listenlake.operators.cleaning import empty_as_null
from listenlake.operators.entities import ARTIST, SONG, USER, Entity
from listenlake.operators.events import EVENT_COLUMNS, clean_activity
from listenlake.operators.skew import note_hot_keys
from listenlake.sources.files import read_parquet
from listenlake.sources.tables import EVENT_SCHEMA, read_table

# Config key for a Parquet table of cleaned events (e.g. the fact table) to read instead of
# raw activity.
EVENTS_SETTING = "spark.listenlake.events"


class Inputs:
    """Lazy access to the raw tables in a data directory and their cleaned views."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._events_path = spark.conf.get(EVENTS_SETTING, None)

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self._spark, self._data_dir, name)

    def export(self, entity: Entity) -> DataFrame:
        """Return an entity's raw rows with empty strings as null, matching CSV staging."""
        return empty_as_null(self.table(entity.raw_table))

    def cleaned(self, entity: Entity) -> DataFrame:
        """Return an entity's cleaned rows, matching the output of its CSV load."""
        return entity.clean(self.export(entity))

    @cached_property
    def activity(self) -> DataFrame:
        """The raw listening activity."""
        return self.table("user_activity")

    @cached_property
    def events(self) -> DataFrame:
        """Valid events, deduplicated by event id."""
        if self._events_path:
            stored_events = read_parquet(self._spark, self._events_path, EVENT_SCHEMA)
            return stored_events.select(*EVENT_COLUMNS)
        return clean_activity(self.activity)

    def activity_by(self, key: str) -> DataFrame:
        """Return raw activity annotated with hot keys, for operations that shuffle by ``key``."""
        return note_hot_keys(self.activity, key)

    def events_by(self, key: str) -> DataFrame:
        """Return cleaned events annotated with hot keys, for operations that shuffle by ``key``.

        Hot keys are counted directly on a stored table, which is cheap to scan.
        """
        if self._events_path:
            return note_hot_keys(self.events, key)
        return clean_activity(self.activity_by(key))

    @cached_property
    def last_arrival(self) -> date:
        """The date on which the latest activity was received."""
        return self.activity.agg(F.to_date(F.max("received_at"))).first()[0] or date(
            1970, 1, 1
        )

    def history_and_last_week(self) -> dict[date, DataFrame]:
        """Split raw activity into history and last-week batches, keyed by arrival cutoff date."""
        arrival_date = F.to_date("received_at")
        week_ago = self.last_arrival - timedelta(days=7)
        return {
            week_ago: self.activity.filter(arrival_date <= F.lit(week_ago)),
            self.last_arrival: self.activity.filter(arrival_date > F.lit(week_ago)),
        }

    @cached_property
    def artists(self) -> DataFrame:
        """Cleaned artists, one row per artist id."""
        return self.cleaned(ARTIST)

    @cached_property
    def songs(self) -> DataFrame:
        """Cleaned songs, one row per song id."""
        return self.cleaned(SONG)

    @cached_property
    def song_dimension(self) -> DataFrame:
        """Songs enriched with artist name and country."""
        return dimensions.song_dimension(self.songs, self.artists)

    @cached_property
    def users(self) -> DataFrame:
        """The user dimension, one row per user id."""
        return dimensions.user_dimension(self.cleaned(USER))


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union same-schema DataFrames, adding each one's name as a leading ``label_col`` column."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
