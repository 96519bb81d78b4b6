"""Validate, standardize and deduplicate raw activity events for analytics."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions.measures import ACTIONS, is_action
from listenlake.functions.text import normalize_text
from listenlake.operators.ranking import deduplicate_by_id

# Deduplication keeps the first row per event id, ordered by these columns.
EVENT_ATTRIBUTES = ("event_ts", "user_id", "song_id", "action", "listened_sec")
EVENT_COLUMNS = ("event_id", *EVENT_ATTRIBUTES)


def validity_rules() -> dict[str, Column]:
    """Return the validation predicates for raw activity rows, keyed by rule name."""
    id_checks = [F.col(name).isNotNull() for name in ("event_id", "user_id", "song_id")]
    return {
        "ids_present": reduce(lambda a, b: a & b, id_checks),
        "time_present": F.col("event_ts").isNotNull(),
        "action_known": normalize_text("action").isin(*ACTIONS),
    }


def is_valid_event() -> Column:
    """Check whether a raw activity row passes all validation rules."""
    return reduce(lambda a, b: a & b, validity_rules().values())


def standardize_events(raw: DataFrame) -> DataFrame:
    """Keep valid rows, then trim and lower-case ``action``. Supports streaming DataFrames."""
    return raw.filter(is_valid_event()).withColumn("action", normalize_text("action"))


def dedup_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the row with the earliest timestamp."""
    return deduplicate_by_id(events, "event_id", EVENT_ATTRIBUTES)


def clean_activity(raw: DataFrame) -> DataFrame:
    """Return one valid row per event id, the input to all batch analytics."""
    return dedup_events(standardize_events(raw).select(*EVENT_COLUMNS))


def filter_plays(events: DataFrame) -> DataFrame:
    """Keep only play events."""
    return events.filter(is_action("play"))


def event_date() -> Column:
    """Return the UTC date of the event."""
    return F.to_date("event_ts").alias("event_date")


def max_date_subquery(summary: DataFrame, column: str = "event_date") -> Column:
    """Return the latest date in an event summary as a scalar subquery.

    The subquery recomputes its input, so ``summary`` should be materialized.
    """
    return summary.agg(F.max(column)).scalar()
