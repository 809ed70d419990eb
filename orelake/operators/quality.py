"""Data quality checks. All checks in a suite run in a single pass over the data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.functions.text import quoted

logger = logging.getLogger(__name__)

DEFAULT_TOLERANCE = 0.01


class QualityError(ValueError):
    """Raised when a required data quality check fails."""


@dataclass(frozen=True)
class CheckResult:
    """Result of a single check. `failure_message` applies only if the check failed."""

    check_name: str
    observed: int
    threshold: int
    passed: bool
    failure_message: str


@dataclass(frozen=True)
class SuiteResult:
    """Results of all checks run against one DataFrame."""

    row_count: int
    checks: Sequence[CheckResult]

    @property
    def passed(self) -> bool:
        return all(check.passed for check in self.checks)


class Check(Protocol):
    """A data quality rule evaluated from aggregate metrics."""

    def measures(self, rows: DataFrame) -> list[Column]:
        """Return the aggregate expressions the check needs in addition to the row count."""

    def judge(
        self, rows: DataFrame, row_count: int, metrics: Sequence[int]
    ) -> CheckResult:
        """Evaluate the check using the computed values of `measures`."""


@dataclass(frozen=True)
class MinRowCount:
    """Check that the fraction of expected rows missing does not exceed `tolerance`."""

    expected: int
    tolerance: float = DEFAULT_TOLERANCE

    def measures(self, rows: DataFrame) -> list[Column]:
        return []

    def judge(
        self, rows: DataFrame, row_count: int, metrics: Sequence[int]
    ) -> CheckResult:
        min_rows = int(self.expected * _required_fraction(self.tolerance))
        message = f"Row count check FAILED: {row_count} rows, but at least {min_rows} are needed"
        return CheckResult(
            "row_count", row_count, min_rows, row_count >= min_rows, message
        )


@dataclass(frozen=True)
class NoNulls:
    """Check that the columns contain no nulls. Reports the number of rows with any null."""

    columns: Sequence[str]

    def measures(self, rows: DataFrame) -> list[Column]:
        null_conditions = [is_missing(rows, name) for name in self.columns]
        has_null = F.array_contains(F.array(F.lit(False), *null_conditions), True)
        return [F.count_if(condition) for condition in (has_null, *null_conditions)]

    def judge(
        self, rows: DataFrame, row_count: int, metrics: Sequence[int]
    ) -> CheckResult:
        invalid_row_count, *null_counts = metrics
        message = format_null_failure(dict(zip(self.columns, null_counts)))
        return CheckResult(
            "nulls", invalid_row_count, 0, invalid_row_count == 0, message
        )


@dataclass(frozen=True)
class UniqueKey:
    """Check that there are no duplicate keys. Null is treated as a regular value."""

    columns: Sequence[str]

    def measures(self, rows: DataFrame) -> list[Column]:
        key_columns = [
            quoted(name) if name in rows.columns else F.lit(0) for name in self.columns
        ]
        return [F.count_distinct(F.struct(*key_columns))]

    def judge(
        self, rows: DataFrame, row_count: int, metrics: Sequence[int]
    ) -> CheckResult:
        duplicate_count = row_count - metrics[0]
        message = format_duplicate_failure({",".join(self.columns): duplicate_count})
        return CheckResult(
            "duplicates", duplicate_count, 0, duplicate_count == 0, message
        )


@dataclass(frozen=True)
class HasColumns:
    """Check that the columns exist and, if given as a mapping, have the specified types."""

    columns: Sequence[str] | Mapping[str, str]

    def measures(self, rows: DataFrame) -> list[Column]:
        return []

    def judge(
        self, rows: DataFrame, row_count: int, metrics: Sequence[int]
    ) -> CheckResult:
        if isinstance(self.columns, Mapping):
            missing_fields = [
                field for field in self.columns.items() if field not in rows.dtypes
            ]
            missing = [f"{name} {data_type}" for name, data_type in missing_fields]
        else:
            missing = [name for name in self.columns if name not in rows.columns]
        message = f"Schema check FAILED: missing {', '.join(missing)}"
        return CheckResult("schema", len(missing), 0, not missing, message)


def run_checks(rows: DataFrame, checks: Sequence[Check]) -> SuiteResult:
    """Run all checks without stopping at the first failure."""
    metric_exprs = [
        F.array(*check.measures(rows)).cast("array<bigint>") for check in checks
    ]
    row_count, *metrics = rows.agg(F.count("*"), *metric_exprs).first()
    results = [
        check.judge(rows, row_count, values) for check, values in zip(checks, metrics)
    ]
    return SuiteResult(row_count, results)


def enforce(rows: DataFrame, checks: Sequence[Check], subject: str = "rows") -> int:
    """Return the row count if all checks pass, or raise a QualityError listing every failure."""
    result = run_checks(rows, checks)
    _raise_failures(result.checks, subject)
    logger.info(
        "%s passed: %d rows, %d columns", subject, result.row_count, len(rows.columns)
    )
    return result.row_count


def make_row_count_audit(
    expected: int,
    *checks: Check,
    subject: str = "written rows",
    tolerance=DEFAULT_TOLERANCE,
) -> Callable[[DataFrame], int]:
    """Build a write audit that enforces MinRowCount and any additional `checks` in one pass."""
    return partial(
        enforce, checks=[MinRowCount(expected, tolerance), *checks], subject=subject
    )


def require_columns(
    rows: DataFrame, columns: Sequence[str] | Mapping[str, str], subject: str = "rows"
) -> None:
    """Enforce HasColumns against the schema without scanning the data."""
    _raise_failures([HasColumns(columns).judge(rows, 0, [])], subject)


def is_missing(rows: DataFrame, name: str) -> Column:
    """Return a predicate for null or floating-point NaN. A missing column counts as all null."""
    data_type = dict(rows.dtypes).get(name)
    if data_type is None:
        return F.lit(True)
    is_null = F.isnull(quoted(name))
    return (
        is_null | F.isnan(quoted(name)) if data_type in ("float", "double") else is_null
    )


def min_row_count(expected: str, tolerance: float = DEFAULT_TOLERANCE) -> Column:
    """Return the MinRowCount threshold for a column of expected counts."""
    fraction = _required_fraction(tolerance)
    return F.expr(
        f"{quoted(expected)} * {fraction.numerator} div {fraction.denominator}"
    )


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its `count`."""
    return rows.groupBy(*keys).count().filter("count > 1")


def format_null_failure(counts: Mapping[str, int]) -> str:
    """Format a null check failure message from the null count per column."""
    details = ", ".join(
        f"{name} has {count}" for name, count in counts.items() if count
    )
    return f"Null check FAILED: {details}"


def format_duplicate_failure(counts: Mapping[str, int]) -> str:
    """Format a duplicate check failure message from the number of extra rows per key."""
    details = ", ".join(
        f"{key} has {count} surplus rows" for key, count in counts.items() if count
    )
    return f"Duplicate check FAILED: {details}"


def _required_fraction(tolerance: float) -> Fraction:
    """Return 1 - `tolerance` as an exact fraction to avoid floating-point error."""
    if not 0 <= tolerance <= 1:
        raise ValueError(f"The tolerance must lie between 0 and 1, not {tolerance}")
    return 1 - Fraction(str(tolerance))


def _raise_failures(results: Sequence[CheckResult], subject: str) -> None:
    failures = [result.failure_message for result in results if not result.passed]
    if failures:
        raise QualityError(f"{'; '.join(failures)} ({subject})")
