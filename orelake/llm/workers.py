"""Helpers for running Arrow batch functions in Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from io import BytesIO
from pathlib import Path
from threading import Lock
from typing import Generic, TypeVar
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from orelake.functions.text import quoted
from orelake.scratch import scratch_folder
from orelake.sources.location import Location

Item = TypeVar("Item")

BATCH_BYTES = 4 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_applications: set[str] = set()
_prepare_workers_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size if it is not configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    with _prepare_workers_lock:
        if sc.applicationId not in _prepared_applications:
            archive = (
                Location(spark, scratch_folder(spark, "code")) / "orelake-workers.zip"
            )
            archive.write_bytes(_zip_library())
            sc.addPyFile(
                archive.file_system.makeQualified(archive.hadoop_path).toString()
            )
            _prepared_applications.add(sc.applicationId)


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    return buffer.getvalue()


class _LazyValue(Generic[Item]):
    def __init__(self, factory: Callable[[], Item]):
        self._build = factory

    @cached_property
    def result(self) -> Item:
        return self._build()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Item], *args
) -> Callable[[], Item]:
    """Broadcast `args` and return a getter that evaluates `factory(*args)` once per worker."""
    broadcast = spark.sparkContext.broadcast(_LazyValue(partial(factory, *args)))
    return lambda: broadcast.value.result


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each batch with one array per argument."""

    def process_batch(first_array, *other_arrays):
        result = func(first_array, *other_arrays)
        # Workers are reused across tasks and would otherwise retain their peak batch memory.
        pa.default_memory_pool().release_unused()
        return result

    prepare_workers(spark)
    return F.arrow_udf(process_batch, from_arrow_type(return_type))


def sanitize_text(column: str) -> Column:
    """Cast a column to valid UTF-8 for the workers, replacing nulls with empty strings."""
    return F.make_valid_utf8(
        F.coalesce(F.col(quoted(column)).cast("string"), F.lit(""))
    )


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def with_struct_fields(
    df: DataFrame,
    func: Callable[..., pa.Array],
    return_type: pa.StructType,
    *args: Column,
) -> DataFrame:
    """Add the struct fields returned by a batch function, replacing columns of the same name."""
    struct_col = make_batch_udf(df.sparkSession, func, return_type)(*args)
    # A generator ensures the UDF is evaluated once, even if several filters use its fields.
    return df.select(
        *columns_except(df, return_type.names), F.inline(F.array(struct_col))
    )


def columns_except(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the quoted column names not in `names`, matching case-insensitively like Spark."""
    excluded = {name.lower() for name in names}
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def batch_by_size(
    items: Iterable[Item], max_size: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Batch consecutive items up to a total of `max_size`; an oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size_fn(item)
        if batch and batch_size + item_size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch
