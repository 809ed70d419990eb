"""Gold-layer business aggregates: daily sales, customer summary, and event funnel.

Spark computes a distinct count by first adding the counted column to the grouping key, so a
skewed day, customer or event type is pre-aggregated across all tasks before the final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelake.entities import COMPLETED
from orelake.functions.money import money_mean, money_sum


def completed(orders_df: DataFrame) -> DataFrame:
    """Filter to completed orders, which are the ones that count as sales."""
    return orders_df.filter(F.col("status") == COMPLETED)


def daily_sales(orders_df: DataFrame) -> DataFrame:
    """Aggregate completed orders by day: count, revenue, mean and max value, unique customers."""
    orders_by_day = completed(orders_df).groupBy(
        F.col("order_date").alias("sales_date")
    )
    return orders_by_day.agg(
        F.count("*").cast("int").alias("total_orders"),
        money_sum("amount").alias("total_revenue"),
        money_mean("amount").alias("avg_order_value"),
        F.max("amount").alias("max_order_value"),
        F.count_distinct("customer_id").cast("int").alias("unique_customers"),
    )


def customer_summary(orders_df: DataFrame) -> DataFrame:
    """Compute lifetime order metrics per customer, including cancelled and returned orders."""
    return orders_df.groupBy("customer_id").agg(
        F.count("*").cast("int").alias("total_orders"),
        money_sum("amount").alias("lifetime_value"),
        money_mean("amount").alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
    )


def event_funnel(events_df: DataFrame) -> DataFrame:
    """Count events and distinct users per event type."""
    return events_df.groupBy("event_type").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").cast("int").alias("unique_users"),
    )
