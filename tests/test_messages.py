"""Tests for broker message decoding. Messages are synthetic, many deliberately corrupted."""

from datetime import UTC, datetime
from itertools import product

from listenlake.operators.entities import SONG
from listenlake.sources.tables import SCHEMAS
from listenlake.streaming import messages
from listenlake.streaming.sources import kafka_messages
from tests.comparison import assert_same_rows, create_df

NOW = datetime(2025, 1, 1)


def create_activity_messages_df(spark, values):
    rows = [(n, "user_activity", NOW, value) for n, value in enumerate(values)]
    return create_df(spark, rows, SCHEMAS["topic_messages"])


def decode_field_values(spark, field: str, literals) -> list:
    values = [f'{{"{field}": {literal}, "song_id": 5}}' for literal in literals]
    rows = messages.decode_topic(
        create_activity_messages_df(spark, values), messages.USER_ACTIVITY
    ).collect()
    assert all(row.song_id == 5 for row in rows)
    return [row[field] for row in sorted(rows, key=lambda row: row.message_id)]


def test_payload_must_be_a_single_valid_json_object(any_mode):
    valid = ["{}", ' {\n"a": 1}\n', '{"a": 1, "a": 2}', '{"_end_mark": "mine"}']
    invalid = [
        "{} x",
        "{},{}",
        "{}]",
        "{}{}",
        "[{}]",
        "null",
        "",
        None,
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "x',
        '{"a": [1',
        '{},{"_end_mark": 0}]',
    ]
    routed_df = messages.route_messages(
        create_activity_messages_df(any_mode, valid + invalid)
    )
    expected = [(value, "bad_key") for value in valid] + [
        (value, "not_an_object") for value in invalid
    ]
    assert_same_rows(routed_df.select("value", "reason"), expected)


def test_decodes_integer_fields(any_mode):
    invalid = [
        "12.0",
        "1e2",
        '"12"',
        "true",
        "[1]",
        '{"a": 1, "a": 2}',
        "null",
        str(2**63),
    ]
    assert decode_field_values(any_mode, "user_id", [2**63 - 1, "-0", *invalid]) == [
        2**63 - 1,
        0,
        *[None] * 8,
    ]
    assert decode_field_values(any_mode, "listened_sec", [2**31 - 1, 2**31]) == [
        2**31 - 1,
        None,
    ]


def test_decodes_string_fields(any_mode):
    assert decode_field_values(
        any_mode, "action", ['" \\u0050lay"', "7", '["play"]']
    ) == [" Play", None, None]


def test_numeric_and_string_durations_parse_identically(any_mode):
    seconds_by_text = {
        "200": 200,
        "240.9": 240,
        "-5": -5,
        "2e2": None,
        "1.5E2": None,
        "true": None,
    }
    cases = [
        (literal, n)
        for text, n in seconds_by_text.items()
        for literal in (text, f'"{text}"')
    ]
    expected = [(f'{{"duration_sec": {literal}}}', n) for literal, n in cases]
    rows = [(0, "song_metadata", NOW, value) for value, _ in expected]
    messages_df = create_df(any_mode, rows, SCHEMAS["topic_messages"])
    songs_df = SONG.standardize(
        messages.decode_topic(messages_df, messages.SONG_METADATA)
    )
    assert_same_rows(songs_df.select("value", "duration_sec"), expected)


def test_decodes_timestamp_fields(any_mode):
    cases = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T00:00:00.123456789+05:30": datetime(
            2024, 12, 31, 18, 30, 0, 123456
        ),
        "2025-01-01T00:00:00,5-0100": datetime(2025, 1, 1, 1, 0, 0, 500000),
        "2025-01-01T10:15+02": datetime(2025, 1, 1, 8, 15),
        "2025-01-01T00:00:00": None,
        "2025-01-01 00:00:00Z": None,
        "2025-02-30T00:00:00Z": None,
        "2025-01-01T00:00:00+25:00": None,
        "2025-01-01T00:00:00Z\\n": None,
        "2025-01-01": None,
        "now": None,
    }
    literals = [f'"{text}"' for text in cases]
    assert decode_field_values(any_mode, "event_ts", [*literals, "1735689600"]) == [
        *cases.values(),
        None,
    ]


def test_rejected_message_retains_raw_value(spark):
    value = '{"event_id": 1, "user_id": 2, "song_id": 3, "action": "seek"}'
    validated_df = messages.validate_activity(
        create_activity_messages_df(spark, [value])
    )
    expected = [(0, "user_activity", NOW, "not_time_present,not_action_known", value)]
    assert_same_rows(messages.rejects(validated_df), expected)


def test_kafka_records_get_distinct_ids(spark):
    timestamp = NOW.replace(tzinfo=UTC)
    topic_partition_offsets = list(product("ab", (0, 9999), (0, 10**13)))
    records_df = create_df(
        spark,
        [(*position, timestamp, "é".encode()) for position in topic_partition_offsets],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    messages_df = kafka_messages(records_df, ["a", "b"])
    assert messages_df.dtypes == create_activity_messages_df(spark, []).dtypes
    assert messages_df.select("message_id").distinct().count() == len(
        topic_partition_offsets
    )
    assert_same_rows(
        messages_df.select("received_at", "value").distinct(), [(NOW, "é")]
    )
