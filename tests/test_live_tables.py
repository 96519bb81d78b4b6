"""End-to-end tests for the streaming ETL job. Messages are synthetic, some deliberately corrupted."""

import json
from datetime import date, datetime

import pytest

from listenlake.operators.entities import SONG
from listenlake.plans.streams import RUN_STREAMING_ETL_SQL
from listenlake.sources.journal import Journal
from listenlake.sources.tables import SCHEMAS
from listenlake.streaming.etl import LiveTables, get_rejected_messages
from listenlake.streaming.messages import route_messages
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_same_rows, data_files, create_df
from tests.work import count_shuffled_rows


def make_activity_message(
    event_id, day, song_id, user=1, action="play"
) -> tuple[str, str]:
    body = {
        "event_id": event_id,
        "event_ts": f"2025-01-{day:02}T12:00:00Z",
        "user_id": user,
    }
    body |= {"song_id": song_id, "action": action, "listened_sec": 30}
    return "user_activity", json.dumps(body)


def make_song_message(song_id, artist_id, version=1, seconds=200) -> tuple[str, str]:
    body = {
        "song_id": song_id,
        "song_title": "Tune",
        "artist_id": artist_id,
        "duration_sec": seconds,
    }
    return "song_metadata", json.dumps(
        body | {"updated_at": f"2025-01-0{version}T00:00:00Z"}
    )


def make_artist_message(artist_id, name, version=1) -> tuple[str, str]:
    body = {"artist_id": artist_id, "artist_name": name, "country": "uk"}
    return "artist_metadata", json.dumps(
        body | {"updated_at": f"2025-01-0{version}T00:00:00Z"}
    )


BATCHES = {
    "start": [
        *[
            make_song_message(10, 1),
            make_song_message(11, 1),
            make_song_message(20, 2),
            make_song_message(30, 3),
            make_song_message(40, 4),
        ],
        *[
            make_artist_message(1, "ann"),
            make_artist_message(3, "cy"),
            make_artist_message(4, "di"),
        ],
        *[
            make_activity_message(1, 1, 10),
            make_activity_message(2, 1, 11),
            make_activity_message(3, 1, 20),
            make_activity_message(4, 2, 98),
            make_activity_message(5, 2, 99),
        ],
        *[
            make_activity_message(6, 3, 20),
            make_activity_message(7, 4, 30),
            make_activity_message(8, 5, 40),
            make_activity_message(9, 6, 10, user=2),
        ],
    ],
    # Song 10 changes artist, song 98 arrives late, artist 3's name is nulled, and event 6 was a retry.
    "restatements": [
        *[
            make_song_message(10, 2, version=3),
            make_song_message(98, 1),
            make_artist_message(3, None, version=2),
        ],
        *[
            make_activity_message(6, 2, 11),
            make_activity_message(1, 1, 10),
            make_activity_message(10, 6, 10, user=3),
            ("other", "{}"),
        ],
    ],
    "catalog only": [
        make_song_message(10, 3, version=2),
        make_song_message(99, 2),
        make_song_message(11, 4, 2, 5),
        make_artist_message(2, ""),
    ],
}


def make_message_rows(messages) -> list[tuple]:
    return [
        (n, topic, datetime(2025, 2, 1), value)
        for n, (topic, value) in enumerate(messages)
    ]


def create_routed_df(spark, messages):
    return route_messages(
        create_df(spark, make_message_rows(messages), SCHEMAS["topic_messages"])
    )


def assert_summary_matches_sql(tables: LiveTables, messages, directory) -> None:
    data_dir = odd_tables.write(
        directory, {"topic_messages": make_message_rows(messages)}
    )
    assert_matches_sql(tables.summary.read(), data_dir, RUN_STREAMING_ETL_SQL)


@pytest.fixture
def tables(spark, tmp_path):
    return LiveTables(spark, f"{tmp_path}/live")


def test_each_batch_updates_summary_without_rewriting_unaffected_partitions(
    spark, tables, tmp_path
):
    applied_messages, unaffected_files = [], set()
    for batch_name, messages in BATCHES.items():
        tables.apply(batch_name, create_routed_df(spark, messages))
        applied_messages += messages
        assert_summary_matches_sql(tables, applied_messages, tmp_path / batch_name)
        unaffected_files |= data_files(
            tmp_path / "live/artist_days/event_date=2025-01-05"
        )
    assert len(unaffected_files) == 1
    assert date(2025, 1, 3) not in [
        row.event_date for row in tables.summary.read().collect()
    ]
    with pytest.raises(ValueError, match="without a snapshot"):
        tables.seed(SONG, create_df(spark, [], SONG.schema))


def test_batch_is_applied_exactly_once_despite_crashes_during_publish(
    spark, tables, tmp_path, monkeypatch
):
    first_batch = BATCHES["start"]
    second_batch = BATCHES["restatements"]
    tables.apply("first", create_routed_df(spark, first_batch))
    original_record = Journal.record
    crashed_journals = set()

    def crash_once_per_table(journal, step, details=""):
        if not details and journal not in crashed_journals:
            crashed_journals.add(journal)
            raise OSError("storage is gone")
        original_record(journal, step, details)

    monkeypatch.setattr(Journal, "record", crash_once_per_table)
    for _ in ("songs and artists", "summary", "credits", "events"):
        with pytest.raises(OSError, match="storage is gone"):
            tables.apply("second", create_routed_df(spark, second_batch))
    tables.apply("second", create_routed_df(spark, second_batch))
    assert len(crashed_journals) == 5
    assert_summary_matches_sql(tables, first_batch + second_batch, tmp_path / "data")
    assert_same_rows(
        tables.events.read().select("event_id"), [(n,) for n in range(1, 11)]
    )
    assert spark.read.parquet(tables.rejects_path).count() == 1


def test_batch_shuffle_size_is_independent_of_other_artists_history(spark, tmp_path):
    def measure_shuffled_rows(history_size: int) -> int:
        tables = LiveTables(spark, f"{tmp_path}/{history_size}")
        unrelated_plays = [
            make_activity_message(100 + n, 1 + n % 6, 40, user=n)
            for n in range(history_size)
        ]
        tables.apply(
            "history", create_routed_df(spark, BATCHES["start"] + unrelated_plays)
        )
        batch_df = create_routed_df(spark, BATCHES["restatements"])
        return count_shuffled_rows(spark, lambda: tables.apply("batch", batch_df))

    assert measure_shuffled_rows(6000) <= 1.05 * measure_shuffled_rows(600)


def test_invalid_messages_are_rejected_with_reason_and_raw_value(spark):
    reason_by_message = {
        ("Song_Metadata", make_song_message(1, 1)[1]): "unknown_topic",
        ("user_activity", '{"event_id": 1'): "not_an_object",
        make_activity_message(None, 1, 1): "bad_key",
        make_activity_message(
            1, 1, None, action="seek"
        ): "not_ids_present,not_action_known",
        make_song_message(1, 0, seconds=60): "bad_artist_id,bad_duration",
        make_artist_message(0, "ann"): "bad_artist_id",
    }
    rejected_df = get_rejected_messages(
        create_routed_df(spark, [*reason_by_message, *BATCHES["start"]])
    )
    expected = [(*message, reason) for message, reason in reason_by_message.items()]
    assert_same_rows(rejected_df.select("topic", "value", "reason"), expected)
