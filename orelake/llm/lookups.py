"""Skew-aware joins of per-key results back to rows, where one key may cover a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from orelake.llm.workers import columns_except
from orelake.operators.joins import lookup_join

# Well below the general broadcast limit, since executors also need memory for their Python workers.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join `lookup` if its measured size is within the limit; otherwise salt the hot keys."""
    return lookup_join(df, lookup, on, how, BROADCAST_LIMIT_BYTES)


def add_lookup_columns(df: DataFrame, join_key: Column, lookup: DataFrame) -> DataFrame:
    """Left-join `lookup` by matching its first column to `join_key`, adding its other columns.

    Unmatched rows get nulls. Added columns overwrite columns of the same name in `df`.
    """
    value_columns = lookup.columns[1:]
    keyed = df.select(*columns_except(df, value_columns), join_key)
    # Use positional aliases to avoid name collisions with the join's internal columns.
    aliases = [f"_{index}" for index in range(len(keyed.columns) - 1)]
    joined = join_lookup_table(
        keyed.toDF(*aliases, "_key"), lookup.toDF("_key", *value_columns), "_key"
    )
    return joined.select(*aliases, *value_columns).toDF(
        *keyed.columns[:-1], *value_columns
    )
