"""Global and per-group top-k rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the top `k` rows with a leading `place` rank. Each task emits only its local top `k`."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def top_per_group(
    df: DataFrame, group: list[str], k: int, *order: Column | str
) -> DataFrame:
    """Return the top `k` rows of each group, with their rank in `place`.

    Spark limits each group to `k` rows per task before the shuffle, for any `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, so large groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
