"""Approximate queries backed by data sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.lake import create_scratch_lake
from orelake.operators.bloom import FILTER_COLUMNS, build_filter
from orelake.operators.frames import union_by_name
from orelake.operators.profiling import find_frequent_values
from orelake.reports import estimates
from orelake.sources.dataset import read_table, read_tables

JOIN_AND_GROUP_KEYS = {
    "bronze_orders": ["customer_id", "product_name"],
    "bronze_events": ["user_id", "session_id", "page_url"],
}


def approx_event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a user sketch per day and event type, then estimate monthly and total distinct users."""
    sketch_table = create_scratch_lake(spark).table(
        "gold", "daily_user_sketches", estimates.USER_SKETCHES_SCHEMA
    )
    events_df = read_table(spark, data_dir, "stored_events")
    sketch_table.replace(estimates.daily_user_sketches(events_df), keep_layout=True)
    return estimates.users_by_period(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value, by month and overall."""
    return estimates.order_value_quantiles(read_table(spark, data_dir, "stored_orders"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for at least 0.5% of a bronze table and would skew jobs and metrics."""
    return union_by_name(
        find_frequent_values(read_table(spark, data_dir, name), columns).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, columns in JOIN_AND_GROUP_KEYS.items()
    )


def approx_new_event_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of existing event IDs and flag incoming IDs that are definitely new."""
    existing_df, bronze = read_tables(spark, data_dir, "stored_events", "bronze_events")
    bloom_filter_table = create_scratch_lake(spark).table(
        "control", "event_id_filter", FILTER_COLUMNS
    )
    bloom_filter_table.replace(build_filter(existing_df, "event_id"), keep_layout=True)
    return estimates.check_event_id_membership(bronze, bloom_filter_table.read())
