"""Test helpers for building small inputs, inspecting job output and injecting failures."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orelake.entities import Entity
from orelake.schemas import LINEAGE, Columns, as_text, ddl
from orelake.sources.location import Location


class PowerCut(Exception):
    """Raised to simulate a job being killed."""


def create_arrow_table(columns: Columns | str, rows: Iterable[Sequence]) -> pa.Table:
    schema_ddl = columns if isinstance(columns, str) else ddl(columns)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, columns: Columns | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = columns if isinstance(columns, str) else ddl(columns)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def bronze_rows(
    spark: SparkSession, entity: Entity, loads: Mapping[int, list[tuple]]
) -> DataFrame:
    """Build a bronze DataFrame from rows keyed by their ingestion day in July 2024."""
    rows = [
        (*row, july_datetime(day), f"day-{day}")
        for day, load in loads.items()
        for row in load
    ]
    return create_df(spark, {**as_text(entity.fields), **LINEAGE}, rows)


def july_datetime(day: int, hour: int = 1, minute: int = 0) -> datetime:
    return datetime(2024, 7, day, hour, minute)


def write_landing_files(folder: str | Path, files: Mapping[str, str]) -> None:
    for name, text in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def list_data_files(table_path: str) -> set[Path]:
    """List the Parquet files visible to readers of the table."""
    files = (
        path.relative_to(table_path) for path in Path(table_path).rglob("*.parquet")
    )
    return {
        path for path in files if not any(part.startswith("_") for part in path.parts)
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def plans_written(under: str) -> Iterator[list[str]]:
    """Capture the physical plans of Parquet writes to paths containing `under`."""
    original_parquet = DataFrameWriter.parquet
    plans = []

    def parquet_spy(writer: DataFrameWriter, path: str, **options) -> None:
        if under in path:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield plans


@contextmanager
def power_cut_at(move_no: int, under: str = "") -> Iterator[None]:
    """Raise PowerCut instead of the `move_no`-th (1-based) rename of a path containing `under`."""
    original_move_to = Location.move_to
    attempted_moves = []

    def failing_move_to(source: Location, target: Location) -> None:
        if under in source.path:
            attempted_moves.append(source)
            if len(attempted_moves) == move_no:
                raise PowerCut
        original_move_to(source, target)

    with patch.object(Location, "move_to", failing_move_to):
        yield
