"""Queries that ingest landing files into the bronze layer."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.entities import EVENTS, ORDERS, Entity
from orelake.functions.times import utc_now
from orelake.lake import Lake, create_scratch_lake
from orelake.plans.bronze import bronze_table, ingest
from orelake.plans.daily_run import feed, feed_table
from orelake.plans.registry import Registration, enabled_sources, ingest_registered
from orelake.reports.audits import columns_first_seen
from orelake.sources.dataset import read_table, table_path
from orelake.sources.landing import delivered_path, unpack
from orelake.sources.raw import TEXT_FORMATS, Source

DEVICE_FIELDS = {
    "device_os": ("device", "os"),
    "app_version": ("device", "app_version"),
}
WHOLESALE_ORDER_FIELDS = (
    "o_orderkey",
    "o_custkey",
    "o_orderstatus",
    "o_totalprice",
    "o_orderdate",
    "o_orderpriority",
)


def bronze_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV orders as raw strings, one row per line, flagging field count mismatches."""
    return _load_feed(spark, data_dir, ORDERS)


def bronze_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON events as strings, one row per object; a malformed file gives one corrupt row."""
    return _load_feed(spark, data_dir, EVENTS)


def json_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON Lines app events with device fields, flagging malformed lines individually."""
    lake = create_scratch_lake(spark)
    source_name = "app_events"
    land_files(lake, data_dir, source_name)
    source = Source(
        lake.path("raw", source_name),
        "jsonl",
        list(EVENTS.fields),
        nested=DEVICE_FIELDS,
        name_file=delivered_path,
    )
    table = bronze_table(lake, source_name, source)
    ingest(source, table, utc_now())
    parsed_columns = [*EVENTS.fields, *DEVICE_FIELDS]
    return table.read().select(
        *parsed_columns, "is_corrupt", "corrupt_text", "source_file"
    )


def parquet_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Parquet table `orders` into bronze, preserving types and adding lineage."""
    source = Source(table_path(data_dir, "orders"), "parquet", WHOLESALE_ORDER_FIELDS)
    table = bronze_table(create_scratch_lake(spark), "wholesale_orders", source)
    ingest(source, table, utc_now())
    return table.read().select(*WHOLESALE_ORDER_FIELDS, "layer", "source_file")


def registry_driven_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each enabled registry source and count its files, rows, corrupt rows and null keys."""
    lake = create_scratch_lake(spark)
    sources = enabled_sources(read_table(spark, data_dir, "source_registry"))
    subfolders = {source.folder: source.name for source in sources}
    unpack(
        read_table(spark, data_dir, "landing_files"), lake.folders["raw"], subfolders
    )
    return ingest_registered(lake, sources, utc_now(), delivered_path, TEXT_FORMATS)


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orders in daily batches and report each column's first-seen date and completeness."""
    lake = create_scratch_lake(spark)
    files = read_table(spark, data_dir, "landing_files").filter(
        F.col("folder") == ORDERS.name
    )
    files_by_day = files.withColumn("folder", F.to_date("landed_at").cast("string"))
    days = sorted(day for (day,) in files_by_day.select("folder").distinct().collect())
    source = feed(lake, ORDERS, delivered_path)
    table = feed_table(lake, ORDERS)
    unpack(files_by_day, source.path, {day: day for day in days})
    for day in days:
        daily_source = replace(source, path=f"{source.path}/{day}", widens=True)
        ingest(daily_source, table, datetime.fromisoformat(day))
    return columns_first_seen(table.read(all_columns=True))


def get_text_sources(lake: Lake, data_dir: str) -> list[Registration]:
    """Return the enabled text-format sources; a snapshot's `landing_files` only stores text."""
    sources = enabled_sources(read_table(lake.spark, data_dir, "source_registry"))
    return [source for source in sources if source.source_format in TEXT_FORMATS]


def land_files(lake: Lake, data_dir: str, *folders: str) -> None:
    """Extract the snapshot's landing files for the given folders into the lake's raw zone."""
    files = read_table(lake.spark, data_dir, "landing_files")
    unpack(files, lake.folders["raw"], {folder: folder for folder in folders})


def _load_feed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    lake = create_scratch_lake(spark)
    land_files(lake, data_dir, entity.name)
    table = feed_table(lake, entity)
    ingest(feed(lake, entity, delivered_path), table, utc_now())
    return table.read().select(*entity.fields, "is_corrupt", "source_file", "layer")
