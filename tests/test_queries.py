"""Test every built-in query against its SQL definition on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from listenlake.plans.index import all_queries
from listenlake.sources.workspace import materialize
from tests.comparison import assert_matches_sql, final_plan
from tests.work import PlanLog

QUERIES = all_queries()
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)
QUERY_CATALOGUE_PATH = Path(__file__).parents[1] / "docs/queries.md"
DOCUMENTED_COLUMNS = dict(
    re.findall(r"(?m)^\| `(\w+)` \| .+ \| (.+) \|$", QUERY_CATALOGUE_PATH.read_text())
)


def check(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    result_df = query.run(spark.newSession(), data_dir)
    assert ", ".join(result_df.columns) == DOCUMENTED_COLUMNS[name]
    if query.sql:
        assert_matches_sql(result_df, data_dir, query.sql)
    else:
        assert result_df.collect() == []
    assert not UNSCALABLE_OPERATOR_PATTERN.search(final_plan(result_df))


def assert_scalable_plans(log: PlanLog) -> None:
    """Assert that no plan executed since the last check uses an unscalable operator.

    Queries run concurrently, so a failing plan may belong to another query.
    """
    assert not [
        plan for plan in log.new_plans() if UNSCALABLE_OPERATOR_PATTERN.search(plan)
    ]


@pytest.fixture(scope="module")
def plan_log(spark):
    return PlanLog(spark)


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since queries on small tables are mostly idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(
            check, spark, name, request.getfixturevalue(f"{tables}_dir")
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_its_sql(plan_log, outcomes, name, tables):
    outcomes[name, tables].result()
    assert_scalable_plans(plan_log)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not query.sql]
)
def test_query_without_sql_returns_no_rows_for_empty_input(
    plan_log, outcomes, name, tables
):
    outcomes[name, tables].result()
    assert_scalable_plans(plan_log)


def test_scalability_check_covers_materialized_steps(spark):
    log = PlanLog(spark)
    materialize(
        spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs"
    ).collect()
    with pytest.raises(AssertionError):
        assert_scalable_plans(log)
