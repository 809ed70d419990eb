"""Helpers for creating and unioning DataFrames and estimating their size."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.functions.text import quoted
from orelake.schemas import Columns, ddl

LARGE_BYTES = 8 * 1024 * 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: Columns
) -> DataFrame:
    """Create a DataFrame from a few records (e.g. log entries) without using Python workers."""
    payload = json.dumps(list(records), default=lambda dt: dt.isoformat())
    parsed = F.from_json(
        F.lit(payload), f"array<struct<{ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def no_rows(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return from_records(spark, [], schema).limit(0)


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate for `df`, based on the sizes of its source files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_large(df: DataFrame) -> bool:
    """Return whether `df` is large enough to justify a few extra jobs to avoid a shuffle."""
    return estimated_bytes(df) > LARGE_BYTES


def conform_to_schema(
    df: DataFrame, schema: Columns, keep_others: bool = False
) -> DataFrame:
    """Reorder and cast columns to match `schema`. A value that cannot be cast raises an error."""
    casts = [
        f"CAST({quoted(name)} AS {dtype}) {quoted(name)}"
        for name, dtype in schema.items()
    ]
    extra_cols = (
        [quoted(name) for name in df.columns if name not in schema]
        if keep_others
        else []
    )
    return df.selectExpr(*casts, *extra_cols)
