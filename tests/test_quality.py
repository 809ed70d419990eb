from datetime import date

import pytest

from orelake.operators.profiling import find_frequent_values, profile
from orelake.operators.quality import (
    MinRowCount,
    HasColumns,
    NoNulls,
    QualityError,
    UniqueKey,
    enforce,
    repeated_keys,
    run_checks,
)
from orelake.queries import audits
from tests.building import create_df
from tests.comparing import collect_sorted_rows

COLUMNS = "id string, line int, day date, weight double"
DAY = date(2024, 7, 1)


@pytest.fixture
def flawed(spark):
    rows = [
        ("NaN", 1, DAY, 1.0),
        ("b", None, None, float("nan")),
        ("b", None, DAY, None),
    ]
    return create_df(spark, COLUMNS, rows)


def test_enforce_returns_row_count_for_valid_data(spark):
    df = create_df(spark, COLUMNS, [("a", 1, DAY, 1.0), ("a", 2, DAY, 2.0)])
    checks = [
        MinRowCount(2),
        NoNulls(df.columns),
        UniqueKey(["id", "line"]),
        HasColumns(["day"]),
    ]
    assert enforce(df, checks) == 2


@pytest.mark.parametrize(
    "check, message",
    [
        (
            NoNulls(["id", "day", "weight"]),
            "Null check FAILED: day has 1, weight has 2",
        ),
        (NoNulls(["absent"]), "Null check FAILED: absent has 3"),
        (
            UniqueKey(["id", "line"]),
            "Duplicate check FAILED: id,line has 1 surplus rows",
        ),
        (HasColumns(["id", "ID", "price"]), "Schema check FAILED: missing ID, price"),
        (
            HasColumns({"id": "string", "line": "bigint"}),
            "Schema check FAILED: missing line bigint",
        ),
        (MinRowCount(5), "Row count check FAILED: 3 rows, but at least 4"),
    ],
)
def test_failed_check_raises_descriptive_error(flawed, check, message):
    with pytest.raises(QualityError, match=message):
        enforce(flawed, [check])


def test_run_checks_continues_after_failure(flawed):
    result = run_checks(
        flawed, [UniqueKey(["id"]), NoNulls(["day", "weight"]), MinRowCount(3)]
    )
    check_results = [(check.observed, check.passed) for check in result.checks]
    assert check_results == [(1, False), (2, False), (3, True)]
    assert not result.passed


@pytest.mark.parametrize(
    "expected, tolerance, least",
    [(1, 0.01, 0), (100, 0.01, 99), (199, 0.01, 197), (10, 0.9, 1)],
)
def test_min_row_count_threshold_rounds_down_exactly(
    flawed, expected, tolerance, least
):
    assert MinRowCount(expected, tolerance).judge(flawed, 3, []).threshold == least


def test_duplicate_key_detection_includes_nulls(flawed):
    assert collect_sorted_rows(repeated_keys(flawed, ["line"])) == [(None, 2)]


@pytest.mark.parametrize(
    "query, message",
    [
        (
            audits.dq_null_check,
            r"Null check FAILED: .*bronze_orders\.order_date has \d+.*value has 2",
        ),
        (audits.dq_schema_check, r"Schema check FAILED: missing amount in \d+ files"),
        (
            audits.dq_duplicate_check,
            r"Duplicate check FAILED: .*l_linenumber\) has 2 surplus rows",
        ),
    ],
)
def test_quality_reports_raise_in_strict_mode(spark, odd_dir, query, message):
    with pytest.raises(QualityError, match=message):
        query(spark, odd_dir, strict=True)


def test_profile_handles_empty_table(spark):
    profile_df = profile(create_df(spark, COLUMNS, []), ["id"])
    assert collect_sorted_rows(profile_df) == [("id", 0, 4, 0, 0, 0, None, None, None)]


def test_finds_frequent_values_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'guest ' WHEN id % 100 = 1 THEN 'kiosk' ELSE string(id) END"
    df = spark.range(30_000, numPartitions=4).selectExpr(
        f"{key_expr} AS key", "'' AS blank"
    )
    assert collect_sorted_rows(find_frequent_values(df, ["key", "blank"])) == [
        ("key", "guest", 10_000, 30_000),
        ("key", "kiosk", 200, 30_000),
    ]
