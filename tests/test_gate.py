"""Tests for the data quality gate that publishes or quarantines each daily batch."""

from collections import Counter
from datetime import date, datetime
from itertools import count

import pytest

from listenlake.jobs import gate as gating
from listenlake.jobs.gate import (
    BATCH,
    HELD,
    PUBLISHED,
    ActivityQualityGate,
    QualityThresholds,
)
from listenlake.sources.storage import Location
from listenlake.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows, data_files, create_df


def make_activity_rows(
    day: int, valid: int, invalid: int = 0, repeats: int = 0
) -> list[tuple]:
    timestamp = datetime(2025, 1, day, 23, 59)
    event_ids = [*range(valid), *[0] * repeats, *[None] * invalid]
    return [
        (event_id, timestamp, 1, 1, " Play", 30, timestamp) for event_id in event_ids
    ]


def activity(spark, rows):
    return create_df(spark, rows, SCHEMAS["user_activity"])


def get_report_values(gate: ActivityQualityGate, column: str) -> list:
    return [row[column] for row in sorted(gate.report().collect())]


@pytest.fixture
def gate(spark, tmp_path):
    return ActivityQualityGate(spark, str(tmp_path))


def test_publishes_batches_at_thresholds_and_quarantines_batches_beyond(spark, gate):
    passing_rows = make_activity_rows(1, 16, invalid=2, repeats=2) + make_activity_rows(
        2, 10
    )
    failing_batches = {
        "invalid": make_activity_rows(5, 17, invalid=2),
        "repeats": make_activity_rows(6, 17, repeats=2),
        "invalid,repeats,volume": make_activity_rows(7, 1, invalid=1, repeats=1),
    }
    quarantined_rows = [
        (*row, checks) for checks, rows in failing_batches.items() for row in rows
    ]
    gate.admit(activity(spark, passing_rows + quarantined_rows))
    assert get_report_values(gate, "failed_checks") == ["", "", *failing_batches]
    assert get_report_values(gate, "baseline_rows") == [None, 20, 15, 19, 19]
    valid_rows = [row for row in passing_rows if row[0] is not None]
    assert_same_rows(gate.read(PUBLISHED).drop(BATCH), valid_rows)
    assert_same_rows(gate.read(HELD).drop(BATCH), quarantined_rows)


def test_thresholds_are_configurable(spark, tmp_path):
    gate = ActivityQualityGate(
        spark, str(tmp_path), QualityThresholds(100, 0, 90, baseline_batches=1)
    )
    gate.admit(
        activity(
            spark,
            make_activity_rows(1, 0, 2)
            + make_activity_rows(2, 19, repeats=1)
            + make_activity_rows(3, 17),
        )
    )
    assert get_report_values(gate, "failed_checks") == ["", "repeats", "volume"]
    assert get_report_values(gate, "published_rows") == [0, 0, 0]


def test_baseline_uses_stored_results_and_rerun_is_idempotent(spark, gate, tmp_path):
    daily_batches = [make_activity_rows(1, 10, invalid=10), make_activity_rows(2, 9)]
    for day, rows in enumerate(daily_batches, 1):
        assert gate.admit(activity(spark, rows)) == [date(2025, 1, day)]
    assert get_report_values(gate, "failed_checks") == ["invalid", "volume"]
    files_before = data_files(tmp_path)
    assert gate.admit(activity(spark, daily_batches[0] + daily_batches[1])) == []
    assert data_files(tmp_path) == files_before


def test_revalidates_day_with_new_rows_and_rejects_partial_day(spark, gate):
    gate.admit(activity(spark, make_activity_rows(1, 10) + make_activity_rows(2, 2)))
    assert get_report_values(gate, "held_rows") == [0, 2]
    gate.admit(activity(spark, make_activity_rows(2, 8)))
    with pytest.raises(ValueError, match="whole days"):
        gate.admit(activity(spark, make_activity_rows(2, 1)))
    assert_same_rows(
        gate.report().select("published_rows", "held_rows"), [(10, 0), (8, 0)]
    )


def test_rejects_rows_with_null_arrival_time(spark, gate):
    with pytest.raises(ValueError, match="no batch"):
        gate.admit(activity(spark, [(*make_activity_rows(1, 1)[0][:-1], None)]))


@pytest.mark.parametrize("renames", range(4))
def test_interrupted_publish_is_atomic_per_batch(spark, gate, monkeypatch, renames):
    gate.admit(activity(spark, make_activity_rows(1, 10)))
    new_batches_df = activity(
        spark, make_activity_rows(2, 10) + make_activity_rows(3, 10)
    ).repartition(3)
    original_move = Location.move_to
    move_counter = count()

    def flaky_move(source, target):
        if next(move_counter) == renames:
            raise OSError("storage is gone")
        original_move(source, target)

    def get_published_batch_sizes() -> list[int]:
        return list(Counter(gate.read(PUBLISHED).select(BATCH).collect()).values())

    monkeypatch.setattr(Location, "move_to", flaky_move)
    with pytest.raises(OSError, match="storage is gone"):
        gate.admit(new_batches_df)
    assert set(get_published_batch_sizes()) == {10}
    gate.admit(new_batches_df)
    assert (
        get_published_batch_sizes()
        == get_report_values(gate, "published_rows")
        == [10, 10, 10]
    )


def test_publish_fails_when_rows_differ_from_validated_rows(spark, gate, monkeypatch):
    original_judge_batches = gating.judge_batches
    monkeypatch.setattr(
        gating,
        "judge_batches",
        lambda df, *args: original_judge_batches(df.limit(9), *args),
    )
    with pytest.raises(RuntimeError, match="not those that were checked"):
        gate.admit(activity(spark, make_activity_rows(1, 10)))
    assert gate.read(PUBLISHED).isEmpty() and gate.report().isEmpty()
