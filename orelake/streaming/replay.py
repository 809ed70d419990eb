"""Replay historical data to a streaming job in waves, to bootstrap its tables or test restarts.

Each function yields once per wave, after that wave has appeared in the watched folder. Rows or
files with the same timestamp always arrive together, and waves arrive in chronological order.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.functions.times import time_literal
from orelake.scratch import scratch_folder
from orelake.sources.landing import unpack
from orelake.sources.location import Location


def replay_loads(
    bronze_df: DataFrame, watched_path: str, num_waves: int = 3
) -> Iterator[None]:
    """Replay bronze rows as Parquet files."""
    staging_path = scratch_folder(bronze_df.sparkSession, "waves")
    waves_df = bronze_df.withColumn(
        "wave", _assign_wave_number(bronze_df, "ingestion_timestamp", num_waves)
    )
    waves_df.write.mode("append").partitionBy("wave").parquet(staging_path)
    return _release_waves(bronze_df, staging_path, watched_path, num_waves)


def replay_files(
    archive_df: DataFrame, watched_path: str, num_waves: int = 3
) -> Iterator[None]:
    """Replay the files of a landing archive."""
    staging_path = scratch_folder(archive_df.sparkSession, "waves")
    waves_df = archive_df.withColumn(
        "folder", _assign_wave_number(archive_df, "landed_at", num_waves).cast("string")
    )
    unpack(
        waves_df, staging_path, {str(wave): f"wave={wave}" for wave in range(num_waves)}
    )
    return _release_waves(archive_df, staging_path, watched_path, num_waves)


def _assign_wave_number(df: DataFrame, time_column: str, num_waves: int) -> Column:
    quantiles = [wave / num_waves for wave in range(1, num_waves + 1)]
    upper_bounds = (
        df.select(time_column)
        .distinct()
        .agg(F.percentile_approx(time_column, quantiles))
        .first()[0]
        or []
    )
    return sum(
        (
            (F.col(time_column) > time_literal(bound)).cast("int")
            for bound in upper_bounds[:-1]
        ),
        F.lit(0),
    )


def _release_waves(
    df: DataFrame, staging_path: str, watched_path: str, num_waves: int
) -> Iterator[None]:
    source, target = (
        Location(df.sparkSession, path) for path in (staging_path, watched_path)
    )
    target.make_folder()
    for wave in range(num_waves):
        if (source / f"wave={wave}").has_data():
            (source / f"wave={wave}").move_to(target / f"wave-{wave}")
            yield
