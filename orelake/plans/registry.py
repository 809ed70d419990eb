"""Metadata-driven ingestion: adding a source takes a new registry row and no code changes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.entities import ENTITIES, Entity
from orelake.functions.text import quoted
from orelake.lake import Lake
from orelake.operators.frames import from_records, union_by_name
from orelake.plans import silver
from orelake.plans.bronze import bronze_table, ingest, read_loaded_files
from orelake.plans.run_log import FAILED, SUCCESS
from orelake.schemas import BRONZE_AUDIT, LINEAGE, as_text
from orelake.session import map_concurrently
from orelake.sources.location import (
    Location,
    limit_listing_parallelism,
    safe_folder_name,
)
from orelake.sources.raw import (
    FORMATS,
    Source,
    get_source_field,
    full_path,
    to_bronze_column_name,
)
from orelake.sources.table import Table

logger = logging.getLogger(__name__)

_COUNT_COLUMNS = ("file_count", "row_count", "corrupt_count", "null_key_count")
LOAD_REPORT_SCHEMA = {
    "folder": "string",
    "entity": "string",
    "load_status": "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
}


@dataclass(frozen=True)
class Registration:
    """The configuration of one source, stored as a row in the registry."""

    folder: str
    entity: str
    source_format: str
    field_separator: str | None
    key_column: str
    expected_columns: Sequence[str | None]

    @property
    def name(self) -> str:
        """The source's subfolder name in both the raw and bronze zones."""
        return safe_folder_name(self.folder)

    def source(
        self, lake: Lake, name_file: Callable[[Column], Column] = full_path
    ) -> Source:
        """Build the `Source` for this entry, including the key column in its declared fields."""
        columns = [
            name
            for name in (*self.expected_columns, self.key_column)
            if name is not None
        ]
        fields = list({name.lower(): name for name in columns}.values())
        path = lake.path("raw", self.name)
        separator = self.field_separator or ","
        return Source(path, self.source_format, fields, separator, name_file=name_file)

    def table(self, lake: Lake) -> Table:
        return bronze_table(lake, self.name, self.source(lake))


@dataclass(frozen=True)
class BronzeUnion:
    """The union of an entity's bronze rows from registered sources and legacy (`adopted`) data."""

    lake: Lake
    entity: Entity
    registry: Sequence[Registration]

    @property
    def sources(self) -> list[Registration]:
        return [entry for entry in self.registry if entry.entity == self.entity.name]

    @property
    def adopted(self) -> Table:
        """The table of rows predating the registry. Its name cannot collide with a source's."""
        columns = {**as_text(self.entity.fields), **BRONZE_AUDIT}
        name = self.entity.name
        return self.lake.table(
            "bronze", f"{name}~adopted", columns, partition_by="ingest_date"
        )

    def rows(self) -> DataFrame:
        """Return the entity's fields as strings plus lineage, regardless of source schemas."""
        dfs = [self.adopted.read()] + [
            entry.table(self.lake).read(all_columns=entry.source_format == "parquet")
            for entry in self.sources
        ]
        return union_by_name(map(self._conformed, dfs))

    def files(self) -> DataFrame:
        """Return the union of `read_loaded_files` for all tables, with each source's `folder`."""
        source_manifests = [
            read_loaded_files(entry.table(self.lake)).withColumn(
                "folder", F.lit(entry.folder)
            )
            for entry in self.sources
        ]
        legacy_manifest = read_loaded_files(self.adopted).withColumn(
            "folder", F.lit(None).cast("string")
        )
        return union_by_name([legacy_manifest, *source_manifests])

    def _conformed(self, df: DataFrame) -> DataFrame:
        fields = [
            get_source_field(df.columns, name).alias(name)
            for name in self.entity.fields
        ]
        return df.select(*fields, *LINEAGE, "ingest_date")


def all_sources(registry_df: DataFrame) -> list[Registration]:
    """Collect the registry to the driver. It is a small config table with one row per source."""
    rows = registry_df.select(*Registration.__dataclass_fields__).collect()
    return [Registration(*row) for row in rows]


def enabled_sources(registry_df: DataFrame) -> list[Registration]:
    return all_sources(registry_df.filter("is_enabled"))


def ingest_registered(
    lake: Lake,
    sources: Sequence[Registration],
    loaded_at: datetime,
    name_file: Callable[[Column], Column] = full_path,
    formats: Collection[str] = FORMATS,
    landings: DataFrame | None = None,
) -> DataFrame:
    """Load each source into its own bronze table and return a report on those tables.

    A source that fails, or whose format is not in `formats`, is logged and reported as FAILED
    without blocking the other sources. `landings` is forwarded to `ingest`.
    """

    def load_source(entry: Registration) -> dict[str, int]:
        if entry.source_format not in formats:
            raise ValueError(
                f"The format {entry.source_format!r} is not one of {formats}"
            )
        source = entry.source(lake, name_file)
        table = bronze_table(lake, entry.name, source)
        ingest(source, table, loaded_at, landings)
        counts = _count_rows(table.read(), entry.key_column)
        return {**counts, "file_count": _count_files(lake, source)}

    def load_and_report(entry: Registration) -> dict[str, object]:
        try:
            status, counts = SUCCESS, load_source(entry)
        except Exception:
            logger.exception("Could not load the source %r", entry.folder)
            status, counts = FAILED, dict.fromkeys(_COUNT_COLUMNS, 0)
        return {
            "folder": entry.folder,
            "entity": entry.entity,
            "load_status": status,
            **counts,
        }

    return from_records(
        lake.spark,
        map_concurrently(lake.spark, load_and_report, sources),
        LOAD_REPORT_SCHEMA,
    )


def merge_registered(
    lake: Lake, sources: Sequence[Registration], run_time: datetime
) -> dict[str, DataFrame]:
    """Upsert each entity's bronze rows into its silver table and return the merge plans by entity.

    IDs that appear in multiple sources are deduplicated, keeping the latest row.
    """

    def merge_entity(entity: Entity) -> tuple[str, DataFrame]:
        bronze_df = BronzeUnion(lake, entity, sources).rows()
        return entity.name, silver.upsert(lake, entity, bronze_df, run_time)

    return dict(map_concurrently(lake.spark, merge_entity, ENTITIES))


def _count_rows(bronze_df: DataFrame, key_column: str) -> dict[str, int]:
    columns_by_name = {name.lower(): F.col(quoted(name)) for name in bronze_df.columns}
    key = columns_by_name.get(to_bronze_column_name(key_column).lower(), F.lit(None))
    counts_df = bronze_df.agg(
        F.count("*").alias("row_count"),
        F.count_if(columns_by_name.get("is_corrupt", F.lit(False))).alias(
            "corrupt_count"
        ),
        F.count_if(F.isnull(key)).alias("null_key_count"),
    )
    return counts_df.first().asDict()


def _count_files(lake: Lake, source: Source) -> int:
    """Count the source's files, including empty files that a scan would skip."""
    if not Location(lake.spark, source.path).exists():
        return 0
    with limit_listing_parallelism(lake.spark):
        listing_df = lake.spark.read.load(
            source.path, "binaryFile", recursiveFileLookup=True
        )
    return len(listing_df._jdf.inputFiles())
