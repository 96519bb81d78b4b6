"""Load line-by-line CSV deliveries and quarantine rows that fail validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from listenlake.operators.deliveries import (
    get_accepted_lines,
    validate_lines,
    latest_deliveries,
    get_rejected_lines,
    parse_user_lines,
)
from listenlake.operators.entities import Entity
from listenlake.operators.quality import rejected_rows
from listenlake.sources.batch_tables import KeyedTable
from listenlake.sources.files import write_parquet
from listenlake.sources.publishing import publish
from listenlake.sources.workspace import materialize


def quarantine_rejects(raw_df: DataFrame, entity: Entity, folder: str) -> DataFrame:
    """Overwrite ``<folder>/<entity>`` with the full rejected rows and their rejection reasons."""
    return publish(rejected_rows(raw_df, entity), f"{folder}/{entity.plural}")


def stage_user_deliveries(lines: DataFrame, path: str) -> DataFrame:
    """Parse all delivered user lines and overwrite the staging table."""
    return publish(parse_user_lines(lines), path)


class DeliveryTable:
    """An artist, song or user table built from deliveries, with a quarantine for invalid lines."""

    def __init__(self, spark: SparkSession, entity: Entity, folder: str):
        schema = f"{entity.schema}, file_name string, line_no bigint"
        deduplicate = partial(latest_deliveries, entity=entity)
        self._entity = entity
        self._table = KeyedTable(
            spark, f"{folder}/{entity.plural}", schema, deduplicate
        )
        self.quarantine_path = f"{folder}/quarantine/{entity.plural}"

    def load(self, batch_id: str, lines: DataFrame) -> None:
        """Upsert this entity's valid lines. Later files take precedence regardless of load order."""
        validated_lines = materialize(
            validate_lines(lines, self._entity), "judged-lines"
        )
        write_parquet(
            get_rejected_lines(validated_lines),
            f"{self.quarantine_path}/batch={batch_id}",
        )
        self._table.upsert(batch_id, get_accepted_lines(validated_lines))

    def read(self) -> DataFrame:
        """Return one row per id, with its source file and line number."""
        return self._table.read()
