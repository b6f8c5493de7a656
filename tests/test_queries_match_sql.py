"""Check that every query with a reference SQL statement returns the same rows as that statement in DuckDB."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from hourtide.queries import catalog
from tests.support import assert_matches_sql, get_physical_plan, recording_plans

QUERIES = catalog()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def compare(name, plans, spark, data_dir, broadcast_limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    result = QUERIES[name](session, data_dir)
    all_plans = "".join([*plans.pop(session, []), get_physical_plan(result)])
    assert "FileScan" in all_plans and not any(
        operator in all_plans for operator in UNSCALABLE_OPERATORS
    )
    assert_matches_sql(result, SQL_STATEMENTS[name], data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, sample_dir):
    """Run the selected comparisons concurrently, since planning and scheduling dominate runtime on tiny inputs."""
    cases = {
        "awkward": (awkward_dir, "32m"),
        "sample_without_broadcasts": (sample_dir, "-1"),
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with recording_plans() as plans, ThreadPoolExecutor(5) as pool:
        yield {
            (params["name"], params["case"]): pool.submit(
                compare, params["name"], plans, spark, *cases[params["case"]]
            )
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", ["awkward", "sample_without_broadcasts"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, case):
    comparisons[name, case].result()
