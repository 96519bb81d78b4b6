"""Tests for plans that limit task size on large inputs. Sizing is patched so small tables qualify."""

import re

import pytest

from listenlake.operators import dimensions, ranking, sizing
from listenlake.plans.index import all_queries
from listenlake.plans.inputs import Inputs
from listenlake.session import overridden, shuffle_partitions
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.work import PlanLog, count_shuffled_rows


@pytest.fixture
def tasks(spark, odd_dir, monkeypatch):
    """Lower the task size so the activity table needs more tasks than cores; return the task count."""
    num_tasks = spark.sparkContext.defaultParallelism + 3
    activity_bytes = sizing.stored_bytes(Inputs(spark, odd_dir).activity)
    monkeypatch.setattr(
        sizing, "STORED_BYTES_PER_TASK", activity_bytes // num_tasks + 1
    )
    return num_tasks


def validate_query_and_get_plans(spark, data_dir: str, name: str) -> str:
    """Run a query, validate it against its SQL definition if any, and return all executed plans."""
    log, query = PlanLog(spark), all_queries()[name]
    result_df = query.run(spark, data_dir)
    if query.sql:
        assert_matches_sql(result_df, data_dir, query.sql)
    return "".join(log.new_plans())


def test_sort_partitions_scale_with_input_size(spark, odd_dir, tasks):
    assert f", {tasks}), REPARTITION_BY_NUM" in validate_query_and_get_plans(
        spark, odd_dir, "play_outcomes"
    )


def test_materialized_events_are_repartitioned_for_sorting(
    spark, odd_dir, tasks, monkeypatch
):
    monkeypatch.setattr(
        sizing, "STORED_BYTES_PER_TASK", sizing.STORED_BYTES_PER_TASK // 3
    )
    plans = validate_query_and_get_plans(spark, odd_dir, "predict_skips")
    assert re.search(r"hashpartitioning\(user_id#\w+, \d+\), REPARTITION_BY_NUM", plans)


@pytest.mark.parametrize(
    "name",
    [
        "publish_star_schema",
        "weekly_activity",
        "daily_activity",
        "enrich_events",
        "incremental_daily_activity",
        "build_listening_fact",
    ],
)
def test_large_dimension_uses_shuffled_hash_join(
    spark, odd_dir, tasks, monkeypatch, name
):
    monkeypatch.setattr(dimensions, "LARGE_DIMENSION_BYTES", 0)
    plans = validate_query_and_get_plans(spark, odd_dir, name)
    assert re.search(r"ShuffledHashJoin.*\nLeft keys \[1\]: \[_key#", plans)


def test_skip_rate_lookups_use_shuffled_hash_joins(spark, odd_dir, monkeypatch):
    predict = all_queries()["predict_skips"].run
    expected = predict(spark, odd_dir).collect()
    monkeypatch.setattr(dimensions, "LARGE_DIMENSION_BYTES", 0)
    log = PlanLog(spark)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(predict(spark, odd_dir), expected)
    # The most recent plan scores the plays, joining the skip rates of the four ID-keyed contexts.
    final_plan = next(log.new_plans()).partition("== Initial Plan ==")[0]
    assert final_plan.count("ShuffledHashJoin") == 4


def test_event_deduplication_partitions_scale_with_input_size(spark, odd_dir, tasks):
    plans = validate_query_and_get_plans(spark, odd_dir, "weekly_activity")
    assert re.search(
        rf"hashpartitioning\(event_id#\w+, {tasks}\), REPARTITION_BY_NUM", plans
    )


def test_hot_keys_in_large_table_are_deduplicated_before_shuffle(spark, monkeypatch):
    key_expr = "CASE WHEN id < 100 THEN id WHEN id % 2 = 0 THEN -1 END AS key"
    skewed_df = spark.range(0, 100_000, 1, 4).selectExpr(key_expr, "id")
    num_tasks = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(
        sizing, "STORED_BYTES_PER_TASK", sizing.stored_bytes(skewed_df) // num_tasks
    )
    deduplicated_df = ranking.deduplicate_by_id(skewed_df, "key", ["id"])
    assert count_shuffled_rows(spark, deduplicated_df.collect) == 100 + 2 * 4
    assert_same_rows(
        deduplicated_df, [(-1, 100), (None, 101), *[(n, n) for n in range(100)]]
    )


def test_stored_bytes_ignores_size_estimates_of_computed_data(spark):
    computed_df = (
        spark.range(100_000).join(spark.range(100_000), "id").localCheckpoint()
    )
    assert sizing.stored_bytes(computed_df) == 0


@pytest.mark.parametrize("name", ["daily_activity", "weekly_activity"])
def test_listener_count_partitions_scale_with_input_size(spark, odd_dir, tasks, name):
    plans = validate_query_and_get_plans(spark, odd_dir, name)
    assert re.search(rf"genre#\w+, user_id#\w+, {tasks}\), REPARTITION_BY_NUM", plans)


def test_catalog_deduplication_partitions_scale_with_input_size(
    spark, odd_dir, monkeypatch
):
    num_tasks = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(
        sizing, "stored_bytes", lambda _: num_tasks * sizing.STORED_BYTES_PER_TASK
    )
    plans = validate_query_and_get_plans(spark, odd_dir, "enrich_events")
    assert re.search(
        rf"hashpartitioning\(song_id#\w+, {num_tasks}\), REPARTITION_BY_NUM", plans
    )


def test_index_buckets_scale_with_initial_load_size(spark, odd_dir, monkeypatch):
    num_buckets = shuffle_partitions(spark) + 3
    monkeypatch.setattr(
        sizing, "stored_bytes", lambda _: num_buckets * sizing.STORED_BYTES_PER_TASK
    )
    plans = validate_query_and_get_plans(spark, odd_dir, "incremental_daily_activity")
    assert f"SelectedBucketsCount: {num_buckets} out of {num_buckets}" in plans


def test_refreshed_date_partitions_are_rebalanced_before_write(spark, odd_dir):
    log = PlanLog(spark)
    query = all_queries()["build_listening_fact"]
    assert_matches_sql(query.run(spark, odd_dir), odd_dir, query.sql)
    write_plans = [
        plan
        for plan in log.new_plans()
        if "WriteFiles" in plan and "completion" in plan
    ]
    assert len(write_plans) == 3 and all(
        "REBALANCE_PARTITIONS_BY_COL" in plan for plan in write_plans
    )
