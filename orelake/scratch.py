"""Scratch storage for intermediate results that are computed once and survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from orelake.session import get_compression_codec, is_local_mode
from orelake.sources.location import Location

_scoped_locations: ContextVar[list[Location]] = ContextVar("made_in_scope")


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`) shared by all executors."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orelake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique scratch directory that Hadoop deletes when the application exits."""
    location = Location(
        spark, f"{shared_root(spark).rstrip('/')}/orelake-{purpose}-{uuid4().hex}"
    )
    location.make_folder()
    location.file_system.deleteOnExit(location.hadoop_path)
    return location.path


def materialize(
    rows: DataFrame, read_with: SparkSession | None = None, dense: bool = False
) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back, by default in the same session.

    This truncates lineage like a checkpoint, but also allows column pruning, predicate pushdown
    and join planning based on the actual size. `dense` trades some speed for better compression.
    """
    spark = read_with or rows.sparkSession
    path = scratch_folder(spark, "rows")
    if (locations := _scoped_locations.get(None)) is not None:
        locations.append(Location(spark, path))
    rows.write.mode("append").parquet(
        path, compression=get_compression_codec(spark) if dense else None
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the directories that `materialize` creates in this context and delete them on exit."""
    locations: list[Location] = []
    token = _scoped_locations.set(locations)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for location in locations:
            location.file_system.delete(location.hadoop_path, True)
            location.file_system.cancelDeleteOnExit(location.hadoop_path)


@contextmanager
def cached(rows: DataFrame, grouped_by: str | None = None) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context and unpersist them on exit.

    `grouped_by` clusters the rows by that column, so filters on it can skip most cached batches.
    A skewed value is still split across several tasks.
    """
    if grouped_by is not None:
        rows = rows.hint("rebalance", grouped_by).sortWithinPartitions(grouped_by)
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()
