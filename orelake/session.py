"""Spark session setup, configuration helpers and concurrent job submission."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active `preferring` contexts using each setting, keyed by (session ID, config key).
_settings_ref_counts: Counter[tuple[int, str]] = Counter()
_settings_lock = Lock()


def build_session(
    app_name: str = "orelake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a shuffle stage in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_compression_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec for tables and large results, defaulting to zstd."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply tuning settings without overriding any that the user has set."""
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _settings_ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _settings_ref_counts[id(spark), key] += 1
            spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _settings_ref_counts[id(spark), key] -= 1
                if not _settings_ref_counts[id(spark), key]:
                    del _settings_ref_counts[id(spark), key]
                    spark.conf.unset(key)


@contextmanager
def in_own_session(
    rows: DataFrame, settings: Mapping[str, object]
) -> Iterator[DataFrame]:
    """Yield `rows` in a copy of their session, with extra `settings` isolated from other jobs."""
    spark = rows.sparkSession
    view_name = f"orelake_{uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {**settings, **spark.conf.getAll}.items():
        if isolated_session.conf.isModifiable(key) or not key.startswith("spark."):
            isolated_session.conf.set(key, str(value))
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run `job` on each item concurrently, so straggler tasks do not leave the cluster idle.

    Jobs must be independent. All of them finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument jobs concurrently using `map_concurrently`."""
    return map_concurrently(spark, operator.call, jobs)
