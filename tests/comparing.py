"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DECIMAL(18,2)": "decimal(18,2)",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in the snapshot."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return conn


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in canonical order, using Arrow to avoid converting timezone-naive timestamps."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        values = [
            value for value in row if value is not None and not isinstance(value, float)
        ]
        return [tuple(value is None for value in row), *[(value,) for value in values]]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the DuckDB query, comparing doubles to nine digits."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.execute(sql).fetchall()
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in conn.description
        ]
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(collect_sorted_rows(result_df), expected)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
