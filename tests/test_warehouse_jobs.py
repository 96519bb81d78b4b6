"""Tests for the fact table, star schema, incremental loads and compaction."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from listenlake.jobs import compaction, fact_table
from listenlake.jobs.daily_totals import DailyTotals
from listenlake.jobs.incremental import EventStore, SessionStore, land_batches
from listenlake.operators.events import clean_activity
from listenlake.operators.sessions import session_spans
from listenlake.plans.inputs import Inputs
from listenlake.plans.warehouse import SINGLE_FILE_PARTITIONS_SQL, compact_activity_sink
from listenlake.session import overridden
from listenlake.sources import publishing
from listenlake.sources.batch_tables import PartitionedTable
from listenlake.sources.files import write_parquet
from listenlake.sources.tables import SCHEMAS
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_same_rows, data_files, create_df
from tests.work import count_shuffled_rows

NOON = datetime(2025, 1, 1, 12)
FIRST = date(2025, 1, 6)
SECOND = date(2025, 1, 13)
THIRD = date(2025, 1, 20)


def minutes_after_noon(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def create_plays_df(spark, *events):
    """Create raw play events for one user from (event ID, minutes after noon) pairs."""
    rows = [
        (event_id, minutes_after_noon(minutes), 1, 1, "play", 30, NOON)
        for event_id, minutes in events
    ]
    return create_df(spark, rows, SCHEMAS["user_activity"])


def test_fact_refresh_preserves_rows_and_other_partitions(spark, tmp_path, odd_dir):
    inputs = Inputs(spark, odd_dir)
    path = f"{tmp_path}/fact"
    expected = fact_table.write_listening_fact(
        inputs.events, inputs.songs, path
    ).collect()
    files_before = data_files(tmp_path)
    assert_same_rows(
        fact_table.refresh_dates(inputs.songs, path, [date(2025, 3, 9)]), expected
    )
    assert {f.parent.name for f in files_before - data_files(tmp_path)} == {
        "event_date=2025-03-09"
    }


def test_incremental_fact_load_by_arrival_date_matches_full_build(
    spark, tmp_path, data_dir
):
    inputs = Inputs(spark, data_dir)
    path = f"{tmp_path}/fact"
    first_day, *later_days = (
        inputs.last_arrival - timedelta(offset) for offset in (3, 2, 1, 0)
    )

    def get_activity_as_of(day: date):
        return inputs.activity.filter(F.to_date("received_at") <= F.lit(day))

    fact_table.write_listening_fact(
        clean_activity(get_activity_as_of(first_day)), inputs.songs, path
    )
    for day in later_days:
        fact_df = fact_table.extend_fact(
            get_activity_as_of(day), inputs.songs, path, day
        )
    assert_same_rows(fact_df, fact_table.build_fact_rows(inputs.events, inputs.songs))
    files_before = data_files(tmp_path)
    fact_table.extend_fact(inputs.activity, inputs.songs, path, first_day)
    assert data_files(tmp_path) == files_before


def test_late_events_renumber_sessions_even_after_a_failed_run(
    spark, tmp_path, monkeypatch
):
    path, day_minutes = f"{tmp_path}/fact", 24 * 60
    songs_df = create_df(
        spark, [(1, 1, 100)], "song_id bigint, artist_id bigint, duration_sec int"
    )

    def load_and_get_session_nos(*events) -> list[int]:
        fact_df = fact_table.extend_fact(
            create_plays_df(spark, *events), songs_df, path, NOON.date()
        )
        return [row.session_no for row in fact_df.orderBy("event_id").collect()]

    assert load_and_get_session_nos(
        (1, 0), (2, 5 * day_minutes + 710), (3, 9 * day_minutes)
    ) == [1, 2, 3]
    unaffected_files = data_files(tmp_path / "fact/event_date=2025-01-01")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PartitionedTable, "apply", lambda *_: 1 / 0)
        load_and_get_session_nos((4, 20 * day_minutes))
    assert load_and_get_session_nos((4, 20 * day_minutes)) == [1, 2, 3, 4]
    assert load_and_get_session_nos((5, 5 * day_minutes + 730)) == [1, 2, 3, 4, 2]
    assert load_and_get_session_nos((3, 10)) == [1, 2, 1, 3, 2]
    assert load_and_get_session_nos((6, 30 * day_minutes)) == [1, 2, 1, 3, 2, 4]
    assert unaffected_files and unaffected_files < data_files(tmp_path)


@pytest.mark.parametrize("job", ["sessions", "fact"])
def test_batch_shuffle_volume_does_not_grow_with_history(spark, tmp_path, job):
    songs_df = create_df(
        spark, [(1, 1, 100)], "song_id bigint, artist_id bigint, duration_sec int"
    )

    def create_activity_df(start_id: int, end_id: int):
        """Create about 200 events per day, with lower IDs for later events."""
        rows = [
            (n, minutes_after_noon(-7 * n), n % 20, 1, "play", 30, NOON)
            for n in range(start_id, end_id)
        ]
        return create_df(spark, rows, SCHEMAS["user_activity"])

    def measure_shuffle(history_size: int) -> int:
        path = f"{tmp_path}/{history_size}"

        def apply_batch(batch_date: date, raw_df) -> None:
            if job == "sessions":
                SessionStore(spark, path).apply(batch_date, raw_df)
            else:
                fact_table.extend_fact(raw_df, songs_df, path, NOON.date())

        apply_batch(FIRST, create_activity_df(0, history_size))
        # Disable broadcast joins to simulate a batch that is too large to broadcast.
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return count_shuffled_rows(
                spark, lambda: apply_batch(SECOND, create_activity_df(-100, 5))
            )

    assert 0 < measure_shuffle(10_000) <= 1.05 * measure_shuffle(1_000)


def test_late_original_event_replaces_retry_across_date_partitions(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    store.merge(FIRST, create_plays_df(spark, (1, 24 * 60), (2, 72 * 60)))
    unaffected_files = data_files(tmp_path / "event_date=2025-01-04")
    for _ in range(2):
        store.merge(SECOND, create_plays_df(spark, (1, 0)))
    assert_same_rows(
        store.read().select("event_id", "event_date", "first_batch", "last_batch"),
        [(1, date(2025, 1, 1), FIRST, SECOND), (2, date(2025, 1, 4), FIRST, FIRST)],
    )
    assert unaffected_files and unaffected_files <= data_files(tmp_path)


def test_late_event_is_appended_without_rewriting_its_partition(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    store.merge(FIRST, create_plays_df(spark, (1, 0)))
    files_before = data_files(tmp_path)
    store.merge(SECOND, create_plays_df(spark, (2, 5)))
    assert files_before < data_files(tmp_path)
    assert_same_rows(
        store.read().select("event_id", "first_batch"), [(1, FIRST), (2, SECOND)]
    )


def test_catch_up_replays_interrupted_batch_and_skips_completed_batches(
    spark, tmp_path, monkeypatch
):
    landing_path = f"{tmp_path}/landed"
    store_path = f"{tmp_path}/events"
    batch_col = F.date_add(F.lit(FIRST), F.minute("event_ts") * 7)
    land_batches(
        create_plays_df(spark, (1, 0), (1, 1), (2, 1), (3, 2)), batch_col, landing_path
    )
    assert EventStore(spark, store_path).catch_up(landing_path, at_most=1) == [FIRST]
    failing_store = EventStore(spark, store_path)
    monkeypatch.setattr(failing_store.table.applied, "record", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_store.catch_up(landing_path)
    store = EventStore(spark, store_path)
    assert [store.catch_up(landing_path) for _ in range(2)] == [[SECOND, THIRD], []]
    assert_same_rows(
        store.read().select("event_id", "first_batch", "last_batch"),
        [(1, FIRST, SECOND), (2, SECOND, SECOND), (3, THIRD, THIRD)],
    )


def test_catch_up_merges_new_files_in_partially_loaded_week(spark, tmp_path):
    landing_path = f"{tmp_path}/landed"
    store = EventStore(spark, f"{tmp_path}/events")
    for event in [(1, 0), (2, 3 * 24 * 60)]:
        create_plays_df(spark, event).write.parquet(
            f"{landing_path}/batch={FIRST}", mode="append"
        )
        assert [store.catch_up(landing_path) for _ in range(2)] == [[FIRST], []]
    assert_same_rows(
        store.read().select("event_id", "last_batch"), [(1, FIRST), (2, FIRST)]
    )


def test_daily_totals_refresh_only_changed_dates(spark, tmp_path):
    store = EventStore(spark, f"{tmp_path}/events")
    totals = DailyTotals(spark, f"{tmp_path}/days")
    songs_df = create_df(spark, [(1, "Pop")], "song_id bigint, genre string")
    days = [date(2025, 1, day) for day in (1, 2, 3)]
    store.merge(FIRST, create_plays_df(spark, (1, 24 * 60)))
    store.merge(SECOND, create_plays_df(spark, (2, 48 * 60)))
    assert totals.refresh(store, songs_df) == days[1:]
    store.merge(THIRD, create_plays_df(spark, (1, 0), (3, 1)))
    assert [totals.refresh(store, songs_df) for _ in range(2)] == [days[:2], []]
    assert_same_rows(
        totals.read().select("event_date", "plays"), [(days[0], 2), (days[2], 1)]
    )


def test_late_events_merge_split_remove_and_add_sessions(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    to_merge = [(1, 0), (2, 60)]
    to_split = [(3, 200), (4, 225), (5, 250)]
    to_remove = [(6, 3000)]
    adjacent, isolated = [(7, 631)], [(8, 900)]
    store.apply(
        FIRST,
        create_plays_df(spark, *to_merge, *to_split, *to_remove, *adjacent, *isolated),
    )
    late_events_df = create_plays_df(spark, (9, 30), (4, 199), (6, 600), (8, 905))
    store.apply(SECOND, late_events_df)
    expected = [
        (1, minutes_after_noon(0), minutes_after_noon(60), 3, 2, "revised"),
        (1, minutes_after_noon(199), minutes_after_noon(200), 2, 1, "revised"),
        (1, minutes_after_noon(250), minutes_after_noon(250), 1, 1, "revised"),
        (1, minutes_after_noon(600), minutes_after_noon(600), 1, 0, "new"),
        (1, minutes_after_noon(631), minutes_after_noon(631), 1, 1, "unchanged"),
        (1, minutes_after_noon(900), minutes_after_noon(900), 1, 1, "unchanged"),
    ]
    assert_same_rows(store.read_changes(SECOND), expected)
    store.apply(THIRD, late_events_df)
    assert_same_rows(store.read(), [row[:4] for row in expected])


def test_out_of_order_and_interrupted_batches_produce_same_sessions(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    rows = odd_tables.activity(rng, spells=80, days=3)
    rng.shuffle(rows)
    first_df, second_df, third_df = (
        create_df(spark, rows[n::3], SCHEMAS["user_activity"]) for n in range(3)
    )
    store = SessionStore(spark, str(tmp_path))
    store.apply(FIRST, first_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(EventStore, "merge", lambda *_: 1 / 0)
        store.apply(SECOND, second_df)
    with pytest.raises(RuntimeError, match="2025-01-13 was interrupted"):
        store.apply(THIRD, third_df)
    store.apply(SECOND, second_df)
    store.apply(THIRD, third_df)
    events_df = clean_activity(first_df.union(second_df).union(third_df))
    assert_same_rows(store.events.read().select(*events_df.columns), events_df)
    assert_same_rows(store.read(), session_spans(events_df).drop("session_no"))


def test_compaction_preserves_rows_and_respects_target_file_size(
    spark, tmp_path, odd_dir
):
    raw_df = Inputs(spark, odd_dir).activity
    landed_df = compaction.land_by_arrival_date(raw_df, f"{tmp_path}/landed")
    job_args = (landed_df, f"{tmp_path}/landed", f"{tmp_path}/compacted")

    def get_max_file_count(df):
        return max(
            row.file_count for row in compaction.describe_partitions(df).collect()
        )

    assert (
        get_max_file_count(
            compaction.compact_by_event_date(*job_args, target_file_bytes=8_000)
        )
        > 1
    )
    compacted_df = compaction.compact_by_event_date(*job_args)
    assert get_max_file_count(compacted_df) == 1
    assert_same_rows(compacted_df.drop("event_date"), raw_df)


def test_compaction_keeps_existing_table_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    landed_df = compaction.land_by_arrival_date(
        create_plays_df(spark, (1, 0), (2, 1)), f"{tmp_path}/landed"
    )
    job_args = (landed_df, f"{tmp_path}/landed", f"{tmp_path}/compacted")
    expected = compaction.compact_by_event_date(*job_args).collect()
    monkeypatch.setattr(
        publishing, "write_parquet", lambda df, *args: write_parquet(df.limit(1), *args)
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact_by_event_date(*job_args)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/compacted"), expected)


def test_compacted_partition_stats_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        compact_activity_sink(spark, data_dir), data_dir, SINGLE_FILE_PARTITIONS_SQL
    )
