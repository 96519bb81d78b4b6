"""Test the command-line interface."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from listenlake.cli import main
from listenlake.jobs.deliveries import DeliveryTable
from listenlake.jobs.star_schema import DIMENSION_KEYS
from listenlake.operators.entities import ARTIST, SONG, USER
from listenlake.operators.events import is_valid_event
from listenlake.plans import events, loads, streams, warehouse
from listenlake.plans.index import all_queries
from listenlake.plans.inputs import Inputs
from listenlake.plans.reports import DAILY_ACTIVITY_SQL
from listenlake.streaming.jobs import MetadataTable, UserStateTable
from tests import odd_tables
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    create_df,
    sql_rows,
)


@pytest.fixture
def inbox(tmp_path):
    """Return a function that writes an edge-case table to a landing directory and returns its path."""

    def write_input(table: str) -> str:
        odd_tables.write_table(
            tmp_path / "in/0.parquet", table, odd_tables.generate_tables()[table]
        )
        return f"{tmp_path}/in"

    return write_input


@pytest.fixture
def stream_places(tmp_path):
    return f"--out {tmp_path}/out --checkpoint {tmp_path}/checkpoint"


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_query_writes_result(spark, odd_dir, tmp_path):
    main(f"query daily_activity --data {odd_dir} --out {tmp_path}/out".split())
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), odd_dir, DAILY_ACTIVITY_SQL
    )


def test_query_backs_up_existing_output(spark, odd_dir, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out/notes.txt").write_text("mine")
    main(f"query valid_age --data {odd_dir} --out {tmp_path}/out".split())
    assert data_files(tmp_path / "out")
    assert [
        backup.read_text() for backup in tmp_path.glob("_replaced/out/*/notes.txt")
    ] == ["mine"]


def test_load_reports_row_counts(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(
        "artist_id,artist_name,country\n1,abe,uk\n0,nobody,uk\n"
    )
    path_args = f"--stage {tmp_path}/stage --warehouse {tmp_path}/tables"
    load_cmd = f"load --artists {tmp_path}/a.csv {path_args} --run-id monday"
    main(f"{load_cmd} --stop-after artists.check".split())
    assert not (tmp_path / "tables").exists()
    main(load_cmd.split())
    assert "|artists_data|2|1|0|1|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(SystemExit):
        main(f"load {path_args}".split())


def test_star_dimension_joins_preserve_fact_row_count(spark, odd_dir, tmp_path):
    main(
        f"star --data {odd_dir} --fact {tmp_path}/fact --warehouse {tmp_path}/star".split()
    )
    fact_df = joined_df = spark.read.parquet(f"{tmp_path}/star/fact_listening")
    for table in ("dim_song", "dim_user", "dim_date"):
        join_key = DIMENSION_KEYS[table]
        joined_df = joined_df.join(
            spark.read.parquet(f"{tmp_path}/star/{table}").select(join_key), join_key
        )
    assert joined_df.count() == fact_df.count() > 0


def test_load_parses_ids_and_durations_from_raw_strings(spark, tmp_path):
    ids = [2**53, 2**53 + 1]
    lines = [
        "song_id,song_title,artist_id,genre,duration_sec,rating",
        "8,Exponent,1,pop,2e2,1",
    ]
    lines += [f"{song_id},Title,1,pop,200.5,4.5" for song_id in (*ids, 7.9)]
    (tmp_path / "s.csv").write_text("\n".join(lines))
    (tmp_path / "u.csv").write_text(
        f"user_id,name,age,country,zip\n{ids[1]},a b,30,uk,01234\n"
    )
    load_cmd = f"load --songs {tmp_path}/s.csv --users {tmp_path}/u.csv --stage {tmp_path}/stage"
    schema = "user_id string, name string, age string, country string, zip string"
    main(
        [
            *load_cmd.split(),
            "--warehouse",
            f"{tmp_path}/tables",
            "--users-schema",
            schema,
        ]
    )
    songs_df, users_df = (
        spark.read.parquet(f"{tmp_path}/tables/{n}_data") for n in ("songs", "users")
    )
    expected = [(song_id, 200, 4.5) for song_id in (*ids, 7)]
    assert_same_rows(songs_df.select("song_id", "duration_sec", "rating"), expected)
    assert_same_rows(users_df.select("user_id", "age", "zip"), [(ids[1], 30, "01234")])


def test_erase_deletes_user_from_all_tables_and_previous_versions(
    spark, odd_dir, inbox, tmp_path
):
    lake = tmp_path / "lake"
    (tmp_path / "u.csv").write_text(
        "user_id,name,age,country\n1,a,30,uk\n2,b,30,uk\nn/a,c,30,uk\n"
    )
    for _ in range(2):
        main(
            f"load --users {tmp_path}/u.csv --stage {lake}/stage --warehouse {lake}/star".split()
        )
    main(f"star --data {odd_dir} --fact {lake}/fact --warehouse {lake}/star".split())
    follow_cmd = (
        f"follow user_state --activity {inbox('user_activity')} --out {lake}/state"
    )
    main(f"{follow_cmd} --checkpoint {tmp_path}/checkpoint".split())
    table_names = "fact state star/fact_listening star/dim_user star/users_data stage/users/cleaned"
    table_paths = [f"{lake}/{name}" for name in table_names.split()]
    retained_rows = [
        spark.read.parquet(path).filter("NOT user_id <=> 1").collect()
        for path in table_paths
    ]
    (tmp_path / "users.csv").write_text("user_id\n1\n")
    erase_cmd = f"erase --users {tmp_path}/users.csv --request 18 --tables {lake}/stage/users/staged"
    main([*erase_cmd.split(), *table_paths])
    for path, expected in zip(table_paths, retained_rows):
        assert_same_rows(spark.read.parquet(path), expected)
    for file in lake.rglob("*.parquet"):
        assert not {1, "1"} & set(
            pq.ParquetFile(file).read().to_pydict().get("user_id", [])
        )


def test_merge_writes_events_and_sessions_and_erase_deletes_user_rows(
    spark, odd_dir, tmp_path
):
    activity_path = f"{odd_dir}/user_activity.parquet"
    main(
        f"merge --activity {activity_path} --batch 2025-03-17 --store {tmp_path}".split()
    )
    session_event_count = (
        spark.read.parquet(f"{tmp_path}/sessions")
        .groupBy()
        .sum("event_count")
        .first()[0]
    )
    assert session_event_count == spark.read.parquet(f"{tmp_path}/events").count()
    table_paths = [f"{tmp_path}/events", f"{tmp_path}/sessions"]
    retained_rows = [
        spark.read.parquet(path).filter("user_id != 1").collect()
        for path in table_paths
    ]
    (tmp_path / "users.csv").write_text("user_id\n1\n1\n404\n")
    main(f"erase --users {tmp_path}/users.csv --request 17 --store {tmp_path}".split())
    for path, expected in zip(table_paths, retained_rows):
        assert_same_rows(spark.read.parquet(path), expected)
    # The erased user must not appear in any file, including staged files.
    for file in tmp_path.rglob("*.parquet"):
        assert 1 not in pq.ParquetFile(file).read().to_pydict().get("user_id", [])


def test_query_accepts_materialized_events(spark, odd_dir, empty_dir, tmp_path):
    main(f"query clean_activity --data {odd_dir} --out {tmp_path}/events".split())
    path_args = f"--data {empty_dir} --events {tmp_path}/events --out {tmp_path}/out"
    main(f"query session_summary {path_args}".split())
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), odd_dir, events.SESSION_SUMMARY_SQL
    )


def test_deliver_builds_table_per_entity(spark, odd_dir, tmp_path):
    lines_path = f"{odd_dir}/csv_lines.parquet"
    main(f"deliver --lines {lines_path} --batch 2025-03-17 --store {tmp_path}".split())
    users_df = DeliveryTable(spark, USER, str(tmp_path)).read()
    assert_matches_sql(users_df, odd_dir, loads.LOAD_USER_DELIVERIES_SQL)


def test_compact_preserves_row_count(spark, inbox, tmp_path):
    landing_dir = inbox("user_activity")
    main(f"compact --activity {landing_dir} --out {tmp_path}/out".split())
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == spark.read.parquet(landing_dir).count()
    )


def test_erase_deletes_compacted_rows_with_null_date(spark, tmp_path):
    now = datetime(2025, 1, 1)
    rows = [
        (1, event_ts, user_id, 1, "play", 1, now)
        for event_ts in (now, None)
        for user_id in (1, 2)
    ]
    odd_tables.write_table(tmp_path / "in/0.parquet", "user_activity", rows)
    (tmp_path / "users.csv").write_text("user_id\n1\n")
    main(f"compact --activity {tmp_path}/in --out {tmp_path}/out".split())
    main(
        f"erase --users {tmp_path}/users.csv --request 19 --tables {tmp_path}/out".split()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").drop("event_date"), rows[1::2]
    )


def test_route_delivers_each_message_exactly_once(
    spark, inbox, stream_places, tmp_path
):
    messages_dir = inbox("topic_messages")
    for _ in range(2):
        main(f"route --messages {messages_dir} {stream_places}".split())
    sinks = [spark.read.parquet(str(path)) for path in (tmp_path / "out").iterdir()]
    assert len(sinks) == 4
    assert (
        sum(sink.count() for sink in sinks) == spark.read.parquet(messages_dir).count()
    )


def test_erase_matches_user_in_raw_dead_letter_payloads(spark, stream_places, tmp_path):
    # Synthetic, deliberately malformed messages.
    user_payloads = [
        '{"user_id": 7}',
        '{"user_id" : "7", "song_id": 1}',
        '{"user_id":7,"event_',
    ]
    other_payloads = ['{"user_id": 77}', '{"song_id": 7}', "", None]
    now = datetime(2025, 1, 1)
    rows = [
        (n, "user_activity", now, payload)
        for n, payload in enumerate(user_payloads + other_payloads)
    ]
    odd_tables.write_table(tmp_path / "in/0.parquet", "topic_messages", rows)
    (tmp_path / "users.csv").write_text("user_id\n7\n")
    dead_letter_dir = tmp_path / "out/dead_letter"
    main(f"route --messages {tmp_path}/in {stream_places}".split())
    main(
        f"erase --users {tmp_path}/users.csv --request 20 --tables {dead_letter_dir}".split()
    )
    assert_same_rows(
        spark.read.parquet(str(dead_letter_dir)).select("value"), zip(other_payloads)
    )
    all_files_df = spark.read.parquet(*map(str, dead_letter_dir.rglob("*.parquet")))
    assert {row.value for row in all_files_df.collect()} == set(other_payloads)


def test_upsert_builds_song_table(spark, odd_dir, inbox, stream_places, tmp_path):
    main(f"upsert songs --messages {inbox('topic_messages')} {stream_places}".split())
    songs_df = MetadataTable(spark, SONG, f"{tmp_path}/out").read()
    assert_matches_sql(songs_df, odd_dir, streams.STREAM_METADATA_SQL)


def test_upsert_bootstraps_from_snapshot(spark, inbox, stream_places, tmp_path):
    song = (404, "Never Updated", 1, None, 200, "Standard")
    create_df(spark, [song], SONG.schema).write.parquet(f"{tmp_path}/snapshot")
    source_args = f"--snapshot {tmp_path}/snapshot --messages {inbox('topic_messages')}"
    main(f"upsert songs {source_args} {stream_places}".split())
    songs_df = MetadataTable(spark, SONG, f"{tmp_path}/out").read()
    assert_same_rows(songs_df.filter("updated_at IS NULL"), [(*song, None)])


@pytest.mark.parametrize(
    ("result", "sql"),
    [
        ("hourly_activity", streams.STREAM_HOURLY_ACTIVITY_SQL),
        ("sessions", streams.STREAM_SESSIONS_SQL),
    ],
    ids=["view", "sessions"],
)
def test_follow_appends_streaming_results(
    spark, odd_dir, inbox, stream_places, tmp_path, result, sql
):
    main(f"follow {result} --activity {inbox('user_activity')} {stream_places}".split())
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out").drop("batch"), odd_dir, sql
    )


def test_follow_rejects_changed_busy_users_on_restart(
    spark, odd_dir, inbox, stream_places, tmp_path
):
    follow_cmd = (
        f"follow plays_with_likes --activity {inbox('user_activity')} {stream_places}"
    )
    user_id = sql_rows(odd_dir, streams.STREAM_WINDOW_JOIN_SQL)[0][0]
    main(f"{follow_cmd} --busy-users {user_id}".split())
    with pytest.raises(ValueError, match="busy users"):
        main(follow_cmd.split())
    pairs_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(pairs_df, odd_dir, streams.STREAM_WINDOW_JOIN_SQL)


def test_follow_maintains_user_state_table(
    spark, odd_dir, inbox, stream_places, tmp_path
):
    main(
        f"follow user_state --activity {inbox('user_activity')} {stream_places}".split()
    )
    users_df = UserStateTable(spark, f"{tmp_path}/out").read()
    assert_matches_sql(users_df, odd_dir, streams.STREAM_USER_STATE_SQL)


def test_gate_accepts_custom_thresholds_and_is_idempotent(spark, inbox, tmp_path):
    threshold_args = (
        "--max-invalid-percent 100 --max-repeated-percent 100 --min-volume-percent 0"
    )
    landing_dir = inbox("user_activity")
    for _ in range(2):
        main(
            f"gate --activity {landing_dir} --out {tmp_path}/out {threshold_args}".split()
        )
    valid_df = spark.read.parquet(landing_dir).filter(is_valid_event())
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/published").drop("received_date"), valid_df
    )


def test_live_resumes_uncommitted_batch(spark, odd_dir, inbox, tmp_path):
    live_cmd = f"live --messages {inbox('topic_messages')} --out {tmp_path}/out"
    for entity in (ARTIST, SONG):
        Inputs(spark, odd_dir).cleaned(entity).write.parquet(
            f"{tmp_path}/{entity.plural}"
        )
        live_cmd += f" --{entity.plural} {tmp_path}/{entity.plural}"
    for _ in range(2):
        main(f"{live_cmd} --checkpoint {tmp_path}/checkpoint".split())
        for commit_file in (tmp_path / "checkpoint/commits").iterdir():
            commit_file.unlink()
    artist_days_df = spark.read.parquet(f"{tmp_path}/out/artist_days")
    summary_df = artist_days_df.select(
        "event_date", *artist_days_df.drop("event_date").columns
    )
    assert_matches_sql(summary_df, odd_dir, streams.RUN_STREAMING_ETL_SQL)
