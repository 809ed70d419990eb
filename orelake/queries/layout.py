"""File layout optimizations: compaction, Z-ordering, file sizing and partition pruning."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.entities import EVENTS, ORDERS
from orelake.lake import create_scratch_lake
from orelake.operators.layout import (
    compact,
    file_statistics,
    read_with_file_numbers,
    write_clustered,
    write_sized,
)
from orelake.plans import silver
from orelake.sources.dataset import read_silver_snapshot, read_table

ROWS_PER_FILE = 50_000


def compact_bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze events split by source file, then compact each daily partition."""
    events = read_table(spark, data_dir, "bronze_events")
    events = events.withColumn("ingest_date", F.to_date("ingestion_timestamp"))
    lake = create_scratch_lake(spark)
    table = lake.table(
        "bronze", EVENTS.name, dict(events.dtypes), partition_by="ingest_date"
    )
    row_id_columns = ["_metadata.file_path", "_metadata.row_index"]
    write_sized(
        table, events, ROWS_PER_FILE, apart_by=["source_file"], identity=row_id_columns
    )
    compact(table)
    return read_with_file_numbers(table)


def zorder_stored_orders(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = ("order_date", "customer_id"),
    min_files: int = 32,
) -> DataFrame:
    """Z-order the orders by date and customer to enable file skipping on either column."""
    orders = read_silver_snapshot(spark, data_dir, ORDERS)
    table = create_scratch_lake(spark).table("silver", ORDERS.name, dict(orders.dtypes))
    write_clustered(table, orders, columns, min_files)
    return read_with_file_numbers(table).select(*ORDERS.fields, "file_no")


def events_sized_write(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write events partitioned by type with a target file size, and return file statistics."""
    events = read_silver_snapshot(spark, data_dir, EVENTS)
    lake = create_scratch_lake(spark)
    table = lake.table(
        "silver", EVENTS.name, dict(events.dtypes), partition_by="event_type"
    )
    write_sized(table, events, rows_per_file, identity=[EVENTS.key])
    return file_statistics(table)


def orders_date_range_read(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 2, 26),
    last: date = date(2024, 3, 3),
) -> DataFrame:
    """Write orders partitioned by date, then read a date range without listing other partitions."""
    table = silver.adopt(
        create_scratch_lake(spark),
        ORDERS,
        read_silver_snapshot(spark, data_dir, ORDERS),
    )
    days = {
        str(first + timedelta(days=offset)) for offset in range((last - first).days + 1)
    }
    return (
        table.read(days)
        .filter(silver.within_days(ORDERS, first, last))
        .select(*ORDERS.fields)
    )
