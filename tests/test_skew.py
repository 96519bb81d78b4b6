"""Tests for the results and physical plans of the skew-handling operators."""

import random
import re
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from listenlake.operators.joins import as_of_join, lookup
from listenlake.operators.ranking import keep_first
from listenlake.operators.running import (
    max_before,
    min_after,
    numbered,
    with_running_aggregates,
    sum_before,
    with_hot_key_blocks,
)
from listenlake.operators.sequences import play_outcomes, song_changes
from listenlake.operators.sessions import sessionize_in_buckets, sessionize
from listenlake.operators.skew import hot_keys, note_hot_keys, drop_hot_key_metadata
from listenlake.plans import events, reports, warehouse
from listenlake.session import overridden
from tests.comparison import assert_same_rows, final_plan, create_df

# Make Spark treat small test tables as skewed and too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_keys_returns_only_keys_that_skew_a_partition(spark):
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id") % 100)
    df = spark.range(300_000).select(key.alias("key"))
    assert hot_keys(df, "key") == [-1]
    assert hot_keys(df.limit(3_000), "key") == []


def test_hot_key_metadata_avoids_scan_and_can_be_dropped(spark):
    fail_on_scan_df = spark.range(1).select(
        F.raise_error("scanned").cast("long").alias("key")
    )
    annotated_df = note_hot_keys(fail_on_scan_df, "key", [7]).filter("key > 0")
    assert hot_keys(annotated_df, "key") == [7]
    assert drop_hot_key_metadata(annotated_df, "key").schema["key"].metadata == {}


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_lookup_triggers_skew_join_where_plain_join_does_not(spark, key_type):
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        "id", key.cast(key_type).alias("key")
    )
    versions_df = spark.range(2000).selectExpr(
        f"{key_type}(id % 1000) AS key", "id AS value"
    )
    lookup_df = keep_first(versions_df, ["key"], [])

    def uses_skew_join(joined_df) -> bool:
        totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("value"))
        assert len(totals_df.collect()) == 1000
        return "skew=true" in final_plan(totals_df)

    with overridden(spark, LARGE_SCALE_CONF):
        assert uses_skew_join(lookup(skewed_df, lookup_df, "key"))
        assert not uses_skew_join(skewed_df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, how):
    df = create_df(
        spark, [(key, "row") for key in (None, -1, 0, 0, 5)], "key int, a string"
    )
    keys = (None, -(2**63), -1, 0, 2**32 + 5)
    lookup_df = create_df(
        spark, [(key, "table") for key in keys], "key bigint, b string"
    )
    assert_same_rows(lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how))
    with pytest.raises(TypeError):
        lookup(df, lookup_df.selectExpr("b AS key"), "key", how)


def test_partial_deduplication_runs_before_shuffle(spark, odd_dir):
    plan = final_plan(events.clean_activity(spark, odd_dir))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_sessionization_and_user_join_share_one_shuffle(spark, odd_dir):
    with overridden(spark, LARGE_SCALE_CONF):
        plan = final_plan(warehouse.enrich_activity(spark, odd_dir))
    # The events are the leftmost branch, which the plan lists first.
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", plan[: plan.index("FileScan")]
    )
    assert shuffle_keys == ["_key", "user_id", "event_id"]


def test_filters_and_projections_are_pushed_down(spark, odd_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(reports.weekly_activity(spark, odd_dir))
    assert "IsNotNull(event_id)" in plan and "GreaterThanOrEqual(age,13)" in plan
    assert "received_at" not in plan


def test_running_aggregates_span_blocks(spark):
    rng = random.Random(3)
    rows = [
        (key, step, rng.choice([None, *range(9)]))
        for key in "ab"
        for step in range(-20, 40)
    ]
    result_df = with_running_aggregates(
        create_df(spark, rows, "key string, step int, value int"),
        ["key"],
        F.floor(F.col("step") / 7),
        ["step"],
        total=sum_before("value"),
        high=max_before("value"),
        low=min_after("value"),
    )
    expected = []
    for key, step, value in rows:
        non_null = [(s, v) for k, s, v in rows if k == key and v is not None]
        before = [v for s, v in non_null if s < step]
        after = [v for s, v in non_null if s > step]
        aggregates = (sum(before), max(before, default=None), min(after, default=None))
        expected.append((key, step, value, *aggregates))
    assert_same_rows(result_df, expected)


def test_row_numbers_span_range_blocks(spark):
    values = random.Random(4).sample(range(-(10**18), 10**18), 300)
    with overridden(spark, LARGE_SCALE_CONF):
        df = numbered(
            create_df(spark, [(v,) for v in values], "value bigint"), ["value"], "n"
        )
    assert_same_rows(df, [(value, n) for n, value in enumerate(sorted(values), 1)])


def test_hot_key_with_tied_timestamps_splits_into_balanced_blocks(spark):
    df = spark.range(9_000).selectExpr(
        "id", "greatest(id - 7999, 0) AS key", "0 AS time"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        split_df = with_hot_key_blocks(df, "key", [0], ["time"])
    counts = dict(split_df.groupBy("_hot_block").count().collect())
    assert (
        counts.pop(None) == 1_000 and len(counts) == 8 and max(counts.values()) < 1_500
    )


def test_as_of_join_treats_version_start_as_inclusive(spark):
    start = datetime(2025, 1, 1)
    microsecond = timedelta(microseconds=1)
    versions = [(1, None, "first"), (1, start, None), (2, start, "only")]
    expected = [
        (1, start - microsecond, "first"),
        (1, start, None),
        (2, start - microsecond, None),
        (2, start + timedelta(days=400), "only"),
        (3, start, None),
    ]
    joined_df = as_of_join(
        create_df(spark, [row[:2] for row in expected], "key int, time timestamp_ntz"),
        create_df(spark, versions, "key int, since timestamp_ntz, name string"),
        "key",
        "time",
        "since",
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("busy_users", [[], [1]], ids=["ordinary", "busy"])
@pytest.mark.parametrize("minutes", [1, 30, 47])
def test_sessionize_matches_sequential_reference_for_any_gap(
    spark, minutes, busy_users
):
    rng = random.Random(minutes)
    gap = timedelta(minutes=minutes)
    deltas = [timedelta(0), gap / 3, gap, gap, gap + timedelta(microseconds=1), gap * 3]
    timestamps = list(
        accumulate(rng.choices(deltas, k=400), initial=datetime(1969, 12, 31, 22))
    )
    expected = []
    session_no = 0
    event_no = 0
    session_start = None
    for index, event_ts in enumerate(timestamps):
        if index == 0 or event_ts - timestamps[index - 1] > gap:
            session_no = session_no + 1
            event_no = 0
            session_start = event_ts
        event_no += 1
        expected.append((index, event_ts, 1, session_no, session_start, event_no))
    schema = "event_id int, event_ts timestamp_ntz, user_id int"
    events_df = create_df(spark, [row[:3] for row in expected], schema).repartition(5)
    annotated_df = note_hot_keys(events_df, "user_id", busy_users)
    assert_same_rows(sessionize(annotated_df, f"{minutes} minutes"), expected)


@pytest.fixture
def bursts(spark):
    """Yield events at three timestamps, a third from user 0, with partition coalescing disabled."""
    rng = random.Random(5)
    start = datetime(2025, 1, 1)
    burst_times = [start + timedelta(minutes=minutes) for minutes in (0, 30, 61)]
    times = rng.choices(burst_times, [18, 1, 1], k=6_000)
    actions = rng.choices(["play", "pause", "skip", "like"], k=len(times))
    rows = [
        (n, times[n], n % 3, rng.randrange(90), actions[n]) for n in range(len(times))
    ]
    schema = "event_id long, event_ts timestamp_ntz, user_id long, song_id long, action string"
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield create_df(spark, rows, schema)


def test_hot_user_burst_is_distributed_across_buckets(bursts):
    counts_df = (
        sessionize_in_buckets(bursts, [0]).filter("user_id = 0").groupBy("lane").count()
    )
    total_events, max_bucket_size = counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_events == 2_000 and max_bucket_size < 400


@pytest.mark.parametrize("operator", [sessionize, play_outcomes, song_changes])
def test_splitting_hot_keys_preserves_results(bursts, operator):
    actual, expected = (
        operator(note_hot_keys(bursts, "user_id", keys)) for keys in ([0, 1], [])
    )
    assert_same_rows(actual, expected)
