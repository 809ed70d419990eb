"""Bronze layer: ingest raw records with source file and ingestion time lineage."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.functions.text import quoted
from orelake.functions.times import as_utc, time_literal
from orelake.lake import Lake
from orelake.operators.frames import no_rows, union_by_name
from orelake.operators.joins import lookup_join
from orelake.operators.layout import append_tidily, auto_compact
from orelake.operators.quality import make_row_count_audit, require_columns
from orelake.schemas import BRONZE_AUDIT, LINEAGE
from orelake.scratch import cached, materialize
from orelake.sources.delimited import parse_delimited
from orelake.sources.json_records import JSON_PARSERS
from orelake.sources.location import Location, limit_listing_parallelism
from orelake.sources.raw import Source, to_bronze_column_name
from orelake.sources.table import Table

logger = logging.getLogger(__name__)

LOADED_FILES_SCHEMA = {**LINEAGE, "row_count": "bigint"}

_MODIFICATION_TIME_EXPR = "unix_millis(_metadata.file_modification_time)"
_MILLISECONDS_PER_DAY = 24 * 60 * 60 * 1000


def bronze_table(lake: Lake, name: str, source: Source) -> Table:
    """Return a source's bronze table, partitioned by ingest date and with schema evolution.

    Fields are stored as strings, except that Parquet sources keep their original types.
    """
    types = {}
    if source.format == "parquet" and Location(lake.spark, source.path).has_data():
        types = dict(lake.spark.read.parquet(source.path).dtypes)
    raw_names = [
        name.lower() if source.format == "csv" else name for name in source.fields
    ]
    fields = {
        to_bronze_column_name(name): types.get(name, "string")
        for name in (*raw_names, *source.nested)
    }
    columns = {**fields, **source.parse_columns, **BRONZE_AUDIT}
    return lake.table(
        "bronze", name, columns, partition_by="ingest_date", evolving=True
    )


def ingest(
    source: Source,
    table: Table,
    loaded_at: datetime,
    landings: DataFrame | None = None,
    also_loaded_in: Sequence[Table] = (),
) -> int:
    """Append source files not yet loaded into `table` and return the number of rows added.

    Each load is committed atomically with a file manifest (its `receipt`), and only if the written
    data contains at least 99% of the source rows. New files can therefore be detected without
    scanning bronze, and a rerun after any failure is idempotent.

    Files listed by `file_path` in `landings` use their `landed_at` as the ingestion timestamp
    instead of `loaded_at`. Files already loaded into any table in `also_loaded_in` are skipped too.
    """
    spark = table.spark
    table.recover()
    if not Location(spark, source.path).has_data():
        return 0
    manifests = [
        read_loaded_files(tbl)
        for tbl in (table, *also_loaded_in)
        if tbl.location.exists()
    ]
    new_files = _find_new_files(source, union_by_name(manifests)) if manifests else None
    mtime_filter = (
        F.lit(True) if new_files is None else _modification_time_filter(new_files)
    )
    if mtime_filter is None:
        logger.info("No new files in %s", source.path)
        return 0

    def build_manifest(written_df: DataFrame) -> DataFrame:
        counts_df = rows_per_file(written_df)
        if new_files is None:
            return counts_df
        return (
            new_files.select("source_file")
            .join(counts_df, "source_file", "left")
            .fillna(0)
        )

    with limit_listing_parallelism(spark):
        scanned = source.scan(spark.read).filter(mtime_filter)
    with _parse_records(scanned, source, new_files) as (records, source_row_count):
        return append_tidily(
            table,
            with_lineage(records, loaded_at, landings),
            labels=[as_utc(loaded_at).date().isoformat()] if landings is None else None,
            audit=make_row_count_audit(
                source_row_count, subject=f"load of {source.path}"
            ),
            receipt=build_manifest,
        )


def read_loaded_files(table: Table) -> DataFrame:
    """Read a bronze table's manifests: one row per file and load, with its `row_count`.

    If the table was written without manifests, it is scanned once to backfill them.
    """
    table.recover()
    manifest_df = table.receipts(LOADED_FILES_SCHEMA)
    if manifest_df is None and table.exists():
        empty_df = no_rows(table.spark, table.columns)
        table.append(empty_df, receipt=lambda _: rows_per_file(table.read()))
        manifest_df = table.receipts(LOADED_FILES_SCHEMA)
    return (
        no_rows(table.spark, LOADED_FILES_SCHEMA)
        if manifest_df is None
        else manifest_df
    )


def rows_per_file(rows: DataFrame) -> DataFrame:
    """Build a manifest by counting bronze rows per file and load."""
    return rows.groupBy(*LINEAGE).agg(F.count("*").alias("row_count"))


def with_lineage(
    records: DataFrame, loaded_at: datetime, landings: DataFrame | None = None
) -> DataFrame:
    """Add the ingestion timestamp, ingest date and layer to records that have a `source_file`."""
    ingestion_ts = time_literal(loaded_at)
    if landings is not None:
        landed_df = landings.selectExpr(
            "file_path AS source_file", "landed_at AS ingestion_timestamp"
        )
        records = lookup_join(records, landed_df, "source_file")
        ingestion_ts = F.coalesce("ingestion_timestamp", ingestion_ts)
    return _with_audit_columns(records.withColumn("ingestion_timestamp", ingestion_ts))


def bootstrap_table(rows: DataFrame, table: Table) -> None:
    """Initialize `table` from rows that were loaded elsewhere, preserving their lineage."""
    rows = _with_audit_columns(rows)
    missing_columns = {
        name: F.lit(None) for name in table.columns if name not in rows.columns
    }
    rows = table.laid_out(rows.withColumns(missing_columns))
    table.append(rows, receipt=rows_per_file, write_id="adopted", keep_layout=True)
    auto_compact(table)


def _with_audit_columns(rows: DataFrame) -> DataFrame:
    ingest_date = F.to_date("ingestion_timestamp")
    return rows.withColumns({"layer": F.lit("bronze"), "ingest_date": ingest_date})


def _find_new_files(source: Source, manifest_df: DataFrame) -> DataFrame:
    """Return the `source_file` and `modified` time of each source file not in `manifest_df`."""
    spark = manifest_df.sparkSession
    with limit_listing_parallelism(spark):
        listing_df = spark.read.load(
            source.path, "binaryFile", recursiveFileLookup=True
        )
    files_df = listing_df.select(
        source.source_file(), F.expr(_MODIFICATION_TIME_EXPR).alias("modified")
    )
    return materialize(files_df.join(manifest_df, "source_file", "left_anti"))


def _modification_time_filter(files_df: DataFrame) -> Column | None:
    """Return a scan predicate matching these files and few others, or None if there are no files.

    Spark applies it to the file listing, so files modified at other times are never opened.
    """
    day_div = f"div {_MILLISECONDS_PER_DAY}"
    earliest, days = files_df.agg(
        F.min("modified"), F.expr(f"collect_set(modified {day_div})")
    ).first()
    if not days:
        return None
    return (F.expr(_MODIFICATION_TIME_EXPR) >= earliest) & F.expr(
        f"{_MODIFICATION_TIME_EXPR} {day_div}"
    ).isin(days)


@contextmanager
def _parse_records(
    scanned: DataFrame, source: Source, only: DataFrame | None
) -> Iterator[tuple[DataFrame, int]]:
    if source.format == "csv":
        with parse_delimited(scanned, source, only) as parsed:
            yield parsed
        return
    records = JSON_PARSERS.get(source.format, _select_typed_records)(scanned, source)
    if only is not None:
        records = lookup_join(
            records, only.select("source_file"), "source_file", "left_semi"
        )
    # Cache so JSON is parsed only once. A write metric would double-count retried tasks.
    with cached(records) if source.format in JSON_PARSERS else nullcontext():
        yield records, records.count()


def _select_typed_records(scanned: DataFrame, source: Source) -> DataFrame:
    require_columns(scanned, source.fields, source.path)
    fields = [
        F.col(quoted(name)).alias(to_bronze_column_name(name))
        for name in scanned.columns
    ]
    return scanned.select(*fields, source.source_file())
