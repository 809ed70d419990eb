"""Compare every query that can be expressed in SQL with DuckDB's result on the same tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.catalog import REFERENCE_SQL
from tests.comparing import assert_matches_sql

UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"

# Disabling broadcast joins forces every lookup onto the code path for tables too large to broadcast.
NON_DEFAULT_SESSION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}
REPORT_MODULES = ("audits", "customers", "history", "lookups", "runs", "sales", "web")
REPORTS = [
    query for query in REFERENCE_SQL if query.__module__.endswith(REPORT_MODULES)
]

# Maps each case to (queries, data directory fixture name, session settings).
CASES = {
    "odd_rows": (REFERENCE_SQL, "odd_dir", {}),
    "generated_shop": (REFERENCE_SQL, "generated_dir", {}),
    "no_rows": (REPORTS, "empty_dir", {}),
    "foreign_session": (REPORTS, "odd_dir", NON_DEFAULT_SESSION_SETTINGS),
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run four at a time as each leaves most cores idle."""

    def run_comparison(query, data_dir: str, settings: dict[str, str]) -> None:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        result_df = query(session, data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert_matches_sql(result_df, REFERENCE_SQL[query], data_dir)
        assert not re.search(UNSCALABLE_OPERATORS, plan) or result_df.isEmpty()

    def submit_comparison(case: str, query):
        _, fixture_name, settings = CASES[case]
        return (case, query), pool.submit(
            run_comparison, query, request.getfixturevalue(fixture_name), settings
        )

    pool = ThreadPoolExecutor(4)
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    yield dict(submit_comparison(**test.callspec.params) for test in selected_tests)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case, query",
    [
        pytest.param(
            case,
            query,
            marks=[pytest.mark.snapshot] if fixture_name == "generated_dir" else [],
        )
        for case, (queries, fixture_name, _) in CASES.items()
        for query in queries
    ],
)
def test_query_matches_reference_sql(comparisons, case, query):
    comparisons[case, query].result()
