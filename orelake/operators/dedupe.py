"""Deterministic deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_REPEATS_PER_CHUNK = 65_536


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Keep the row with the greatest `order` values for each key, sorting nulls lowest.

    The remaining columns break ties, so the result does not depend on input order. Using an
    aggregation instead of a window lets each task deduplicate before the shuffle, so even a
    heavily skewed key shuffles only one row per task. If `count_col` is given, a column of that
    name holds the number of input rows per key.
    """
    tiebreak_cols = [
        name for name in df.columns if name not in keys and name not in order
    ]
    sort_cols = [name for name in (*order, *tiebreak_cols) if name not in keys]
    deduped_df = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)), F.count("*"))
    output_cols = [name if name in keys else f"_winner.{name}" for name in df.columns]
    extra_cols = [F.col("_count").alias(count_col)] if count_col else []
    return deduped_df.toDF(*keys, "_winner", "_count").select(*output_cols, *extra_cols)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Counts must be positive."""
    chunks = F.expr(f"explode(sequence({count_col}, 1, -{_MAX_REPEATS_PER_CHUNK}))")
    repeats = F.expr(
        f"explode(array_repeat(true, int(least({count_col}, {_MAX_REPEATS_PER_CHUNK}))))"
    )
    return (
        df.withColumn(count_col, chunks).withColumn(count_col, repeats).drop(count_col)
    )
