"""Test that tables apply each batch exactly once, even if a job crashes mid-write."""

import pytest
from pyspark.sql import functions as F

from listenlake.sources import batch_tables
from listenlake.sources.batch_tables import (
    PartitionChange,
    IncompletePublishError,
    KeyedTable,
    PartitionedTable,
)
from listenlake.sources.storage import Location
from tests.comparison import assert_same_rows, data_files, final_plan, create_df

COUNTS_SCHEMA = "key bigint, n bigint"
NAMES_SCHEMA = "name string, part int"


def summed(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def counts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, summed)
    table.upsert(
        "first", create_df(spark, [(key, 1) for key in range(12)], COUNTS_SCHEMA)
    )
    return table


@pytest.fixture
def names(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), NAMES_SCHEMA, "part")
    table.apply(
        "first",
        lambda: PartitionChange(create_df(spark, [("a", 1), ("b", 2)], NAMES_SCHEMA)),
    )
    return table


def test_upsert_is_idempotent_and_preserves_compacted_files(spark, tmp_path, counts):
    files_before = data_files(tmp_path)
    applied = [
        counts.upsert("second/try", create_df(spark, [(3, 5)], COUNTS_SCHEMA))
        for _ in range(2)
    ]
    assert applied == [True, False]
    assert_same_rows(counts.read(), [(key, 6 if key == 3 else 1) for key in range(12)])
    assert files_before < data_files(tmp_path)


def test_recent_rows_are_compacted_after_reaching_threshold(spark, tmp_path, counts):
    for batch_id in ("second", "third"):
        counts.upsert(batch_id, create_df(spark, [(3, 5), (12, 1)], COUNTS_SCHEMA))
    expected = [(key, {3: 11, 12: 2}.get(key, 1)) for key in range(13)]
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("part"), expected)
    assert "Exchange" not in final_plan(counts.read())


def make_failing_move(fail_after: int):
    """Return a replacement for ``Location.move_to`` that raises after ``fail_after`` moves."""
    original_move = Location.move_to
    remaining_moves = iter(range(fail_after))

    def failing_move(source, target):
        if next(remaining_moves, None) is None:
            raise ConnectionError
        original_move(source, target)

    return failing_move


@pytest.mark.parametrize("moves_before_the_crash", [0, 1, 2])
def test_next_run_completes_interrupted_rewrite(
    spark, tmp_path, counts, monkeypatch, moves_before_the_crash
):
    batch_df = create_df(spark, [(key, 5) for key in range(6)], COUNTS_SCHEMA)
    counts.upsert("second", batch_df)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "move_to", make_failing_move(moves_before_the_crash))
        counts.upsert("third", batch_df)
    reopened_table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, summed)
    with pytest.raises(IncompletePublishError, match="third"):
        reopened_table.read()
    reopened_table.upsert("third", batch_df)
    assert_same_rows(
        reopened_table.read(), [(key, 11 if key < 6 else 1) for key in range(12)]
    )


@pytest.mark.parametrize("moves_before_the_crash", [0, 1, 2])
def test_interrupted_append_is_applied_exactly_once(
    spark, names, monkeypatch, moves_before_the_crash
):
    new_rows = [("c", 1), ("d", 2), ("e", 3)]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "move_to", make_failing_move(moves_before_the_crash))
        names.apply(
            "second", lambda: PartitionChange(create_df(spark, new_rows, NAMES_SCHEMA))
        )
    names.apply(
        "third", lambda: PartitionChange(create_df(spark, [("f", 3)], NAMES_SCHEMA))
    )
    assert_same_rows(names.read(), [("a", 1), ("b", 2), *new_rows, ("f", 3)])
    assert names.applied.steps() == ["first", "second", "third"]


def test_partition_overwrite_uses_single_write(spark, names, monkeypatch):
    original_write = batch_tables.write_partitions
    write_calls = []
    monkeypatch.setattr(
        batch_tables,
        "write_partitions",
        lambda *args: write_calls.append(original_write(*args)),
    )
    names.apply(
        "second",
        lambda: PartitionChange(
            create_df(spark, [("c", 1)], NAMES_SCHEMA), rewritten=[1]
        ),
    )
    assert_same_rows(names.read(), [("c", 1), ("b", 2)])
    assert len(write_calls) == 1


def test_truncated_staging_manifest_is_ignored(spark, tmp_path, counts):
    Location(spark, f"{tmp_path}/_batches/staged.json").write_text('{"batch": "sec')
    counts.upsert("second", create_df(spark, [(0, 1)], COUNTS_SCHEMA))
    assert_same_rows(counts.read().filter("n > 1"), [(0, 2)])


def test_overwrite_can_empty_a_partition(spark, names):
    names.apply(
        "second",
        lambda: PartitionChange(
            create_df(spark, [("a", 3)], NAMES_SCHEMA), rewritten=[1, 3]
        ),
    )
    assert_same_rows(names.read(), [("a", 3), ("b", 2)])
    assert names.changed_by("second") == ["1", "3"]
    assert names.applied.steps() == ["first", "second"]


def test_failed_batch_computation_leaves_table_unchanged(spark, names):
    failing_df = create_df(spark, [("x", 1)], NAMES_SCHEMA).withColumn(
        "name", F.raise_error("no").cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        names.apply("second", lambda: PartitionChange(failing_df, rewritten=[1]))
    names.recover()
    assert_same_rows(names.read(), [("a", 1), ("b", 2)])
    assert names.applied.steps() == ["first"]
