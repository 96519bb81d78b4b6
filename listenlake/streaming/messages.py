"""Decode broker messages with ``message_id``, ``topic``, ``received_at`` and a JSON ``value``.

All transformations are stateless and work on both batch and streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions.columns import concat_true_flags, pushdown_barrier
from listenlake.functions.json_fields import (
    INT,
    LONG,
    NUMBER_TEXT,
    STRING,
    TIMESTAMP,
    JsonType,
    parse_json_struct,
)
from listenlake.functions.text import normalize_text
from listenlake.operators.events import EVENT_COLUMNS, validity_rules

DEAD_LETTER = "dead_letter"
REJECT_COLUMNS = ("message_id", "topic", "received_at", "reason", "value")


class Topic(NamedTuple):
    """A topic's schema, including the names of its key and timestamp fields."""

    name: str
    key: str
    time: str
    fields: Mapping[str, JsonType]


USER_ACTIVITY = Topic(
    "user_activity",
    key="event_id",
    time="event_ts",
    fields={
        "event_id": LONG,
        "event_ts": TIMESTAMP,
        "user_id": LONG,
        "song_id": LONG,
        "action": STRING,
        "listened_sec": INT,
    },
)
SONG_METADATA = Topic(
    "song_metadata",
    key="song_id",
    time="updated_at",
    fields={
        "song_id": LONG,
        "song_title": STRING,
        "artist_id": LONG,
        "genre": STRING,
        "duration_sec": NUMBER_TEXT,
        "updated_at": TIMESTAMP,
    },
)
ARTIST_METADATA = Topic(
    "artist_metadata",
    key="artist_id",
    time="updated_at",
    fields={
        "artist_id": LONG,
        "artist_name": STRING,
        "country": STRING,
        "updated_at": TIMESTAMP,
    },
)
TOPICS = (USER_ACTIVITY, SONG_METADATA, ARTIST_METADATA)


def with_parsed_records(messages: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Add a struct column named after each topic, populated for that topic's JSON objects.

    Topics that share a field name must use the same type for it. Each message is parsed and
    decoded once, regardless of the number of topics or downstream filters.
    """
    fields = {
        name: json_type for topic in topics for name, json_type in topic.fields.items()
    }
    body = F.col("_body")
    values = {
        name: json_type.decode(body[name]).alias(name)
        for name, json_type in fields.items()
    }
    records = [
        F.when(
            (F.col("topic") == topic.name) & body.isNotNull(),
            F.struct(*[values[name] for name in topic.fields]),
        ).alias(topic.name)
        for topic in topics
    ]
    parsed = messages.withColumn(
        "_body", pushdown_barrier(parse_json_struct(F.col("value"), fields))
    )
    return parsed.select(*messages.columns, F.inline(F.array(F.struct(*records))))


def decode_topic(messages: DataFrame, topic: Topic) -> DataFrame:
    """Decode one topic's messages into typed columns. Fields that fail to parse are null."""
    decoded = with_parsed_records(
        messages.filter(F.col("topic") == topic.name), [topic]
    )
    is_object = F.col(topic.name).isNotNull().alias("is_object")
    return decoded.select(*messages.columns, is_object, f"{topic.name}.*")


def failed_validation_rules() -> Column:
    """Return the comma-separated rules an activity record fails, or an empty string if none."""
    return concat_true_flags(
        {
            f"not_{name}": ~rule.eqNullSafe(True)
            for name, rule in validity_rules().items()
        }
    )


def validate_activity(messages: DataFrame) -> DataFrame:
    """Decode, validate and standardize activity messages. ``reason`` is null for valid events."""
    failures = failed_validation_rules()
    reason = F.when(~F.col("is_object"), "not_an_object").when(failures != "", failures)
    return decode_topic(messages, USER_ACTIVITY).withColumns(
        {"reason": reason, "action": normalize_text("action")}
    )


def valid_events(judged: DataFrame) -> DataFrame:
    """Return the events from activity messages that passed validation."""
    return judged.filter(F.col("reason").isNull()).select("message_id", *EVENT_COLUMNS)


def rejects(judged: DataFrame) -> DataFrame:
    """Return rejected messages with their ``reason`` and raw value."""
    return judged.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def stream_activity(messages: DataFrame) -> DataFrame:
    """Return the valid events in a message stream, without deduplicating redeliveries."""
    return valid_events(validate_activity(messages))


def route_messages(messages: DataFrame, topics: Sequence[Topic] = TOPICS) -> DataFrame:
    """Parse all messages and set a ``reason`` on those that belong in the dead-letter output."""
    is_known = F.col("topic").isin([topic.name for topic in topics]).eqNullSafe(True)
    reason = F.when(~is_known, "unknown_topic")
    for topic in topics:
        matches_topic = F.col("topic") == topic.name
        record = F.col(topic.name)
        reason = (
            reason.when(matches_topic & record.isNull(), "not_an_object")
            .when(matches_topic & record[topic.key].isNull(), "bad_key")
            .when(matches_topic & record[topic.time].isNull(), "bad_time")
        )
    return with_parsed_records(messages, topics).withColumn("reason", reason)


def topic_records(
    routed: DataFrame,
    topic: Topic,
    carry: Sequence[str] = ("message_id", "received_at"),
) -> DataFrame:
    """Select the ``carry`` columns, then the typed fields, from one topic's accepted messages."""
    accepted = routed.filter(F.col("reason").isNull() & (F.col("topic") == topic.name))
    return accepted.select(*carry, f"{topic.name}.*")
