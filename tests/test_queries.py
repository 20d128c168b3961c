"""Test every registered query against its reference SQL."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import assert_matches_sql
from tillstream.plans.scratch import stage
from tillstream.queries.catalog import get_query_registry
from tillstream.queries.statements import load_sql_statements

QUERIES = get_query_registry()
STATEMENTS = load_sql_statements()
FORBIDDEN_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)

# Queries without reference SQL have dedicated tests, so here they only run on empty tables.
CASES = [
    (name, tables)
    for name in QUERIES
    for tables in ("data_dir", "awkward_dir", "empty_dir")
    if name in STATEMENTS or tables == "empty_dir"
]
EMPTY_INPUT_ROW_COUNTS = {
    "price_summary": 8,
    "price_stats_approx": 1,
    "approx_cardinality": 9,
    "describe_tables_job": 25,
}


def find_forbidden_operators(df):
    return re.findall(FORBIDDEN_OPERATORS, df._jdf.queryExecution().simpleString())


@pytest.fixture(scope="module")
def stored_plans():
    """Record the forbidden operators in every written or checkpointed DataFrame, by test case."""
    violations = defaultdict(list)

    def with_plan_check(method):
        def wrapper(df):
            violations[
                df.sparkSession.conf.get("test.case", None)
            ] += find_forbidden_operators(df)
            return method(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        yield violations


def check(spark, name, data_dir, stored_plans):
    session = spark.newSession()
    case_id = f"{name} on {data_dir}"
    session.conf.set("test.case", case_id)
    result = QUERIES[name](session, data_dir)
    assert not stored_plans[case_id] + find_forbidden_operators(result)
    if name in STATEMENTS:
        assert_matches_sql(result, STATEMENTS[name], data_dir)
    else:
        assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def outcomes(spark, request, stored_plans):
    """Run the selected cases concurrently, because one small query leaves most cores idle."""
    tests = (
        item for item in request.session.items if item.originalname == "test_query"
    )
    selected = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    get_fixture = request.getfixturevalue
    yield {
        (name, tables): pool.submit(
            check, spark, name, get_fixture(tables), stored_plans
        )
        for name, tables in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query(outcomes, name, tables):
    outcomes[name, tables].result()


def test_plan_check_detects_materialized_cross_join(spark, stored_plans, monkeypatch):
    def cross_join_query(session, data_dir):
        return stage(session.range(2).crossJoin(session.range(2).toDF("other")))

    monkeypatch.setitem(QUERIES, "crossed", cross_join_query)
    with pytest.raises(AssertionError, match="NestedLoop|Cartesian"):
        check(spark, "crossed", "no tables", stored_plans)
