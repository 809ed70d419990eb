"""Order history queries: change data feed, point-in-time snapshots, SCD Type 2 and restatements."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orelake.entities import ORDERS
from orelake.lake import create_scratch_lake
from orelake.reports import history
from orelake.sources.dataset import read_table, read_tables


def orders_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change feed from merging bronze orders: inserts and update pre- and post-images."""
    existing_df, bronze = read_tables(spark, data_dir, "stored_orders", "bronze_orders")
    return _publish("order_changes", history.change_feed(existing_df, bronze, ORDERS))


def orders_as_of_load(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 7, 15, 12)
) -> DataFrame:
    """Return a snapshot of orders as of `moment`, flagging those changed by later loads."""
    existing_df, bronze = read_tables(spark, data_dir, "stored_orders", "bronze_orders")
    return history.as_of(existing_df, bronze, ORDERS, moment)


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 order history, with a validity interval for each version."""
    bronze = read_table(spark, data_dir, "bronze_orders")
    return _publish("order_versions", history.scd2_history(bronze, ORDERS))


def daily_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each load restated daily sales through late orders, returns and corrections."""
    existing_df, bronze = read_tables(spark, data_dir, "stored_orders", "bronze_orders")
    return history.sales_restatements(existing_df, bronze)


def _publish(table_name: str, df: DataFrame) -> DataFrame:
    table = create_scratch_lake(df.sparkSession).table(
        "silver", table_name, dict(df.dtypes)
    )
    table.replace(df, keep_layout=True)
    return table.read()
