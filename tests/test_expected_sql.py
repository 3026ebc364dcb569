"""Tests that each job with a reference SQL query matches that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from carrel.operators.core.ordered import MIN_SLICE_ROWS
from carrel.plans import get_expected_sql, discover_jobs
from tests.support import assert_matches_sql, configured, get_final_plan, written_plans

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(get_expected_sql())

# These jobs return one row per step, regardless of the input data.
SUMMARY_JOBS = ("run_reports", "keep_database_current")

# This job reads scripts instead of tables.
RESTORE_JOB = "restore_library"

# Operators that don't scale: Cartesian or nested loop joins, and row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# Force the large-table code paths (sliced groups, shuffle joins) for the `awkward` library.
LARGE_TABLE_CONFIG = {MIN_SLICE_ROWS: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def compare(spark, name: str, folder: str) -> None:
    result_df = JOBS[name](spark, folder)
    assert_matches_sql(result_df, name, folder)
    assert not [op for op in FORBIDDEN_OPERATORS if op in get_final_plan(result_df)]


@pytest.fixture(scope="module", params=["medium", "awkward", "hollow", "empty"])
def comparisons(request, spark):
    """Compare the selected jobs on one library and return the completed futures and write plans.

    The jobs run concurrently because each is small enough to leave most cores idle.
    """
    folder = request.getfixturevalue(request.param)
    selected = {item.name for item in request.session.items}
    names = [
        job
        for job in JOBS_WITH_SQL
        if f"test_job_equals_sql[{request.param}-{job}]" in selected
    ]
    settings = LARGE_TABLE_CONFIG if request.param == "awkward" else {}
    with configured(spark, settings), written_plans() as plans, ThreadPoolExecutor(
        6
    ) as pool:
        return {
            name: pool.submit(compare, spark, name, folder) for name in names
        }, plans


def test_write_plans_contain_no_forbidden_operators(comparisons):
    _, plans = comparisons
    assert not [plan for plan in plans for op in FORBIDDEN_OPERATORS if op in plan]


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {*JOBS_WITH_SQL, *SUMMARY_JOBS, RESTORE_JOB})
)
def test_estimate_and_model_jobs_return_no_rows_for_empty_input(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []
