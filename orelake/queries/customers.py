"""Customer value, segmentation and retention queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orelake.reports import customers
from orelake.sources.dataset import read_table, read_tables


def top_customers(spark: SparkSession, data_dir: str, places: int = 100) -> DataFrame:
    """Return the top `places` customers by lifetime value."""
    return customers.most_valuable(read_table(spark, data_dir, "stored_orders"), places)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, report_date: date = date(2024, 6, 30)
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(
        read_table(spark, data_dir, "stored_orders"), report_date
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    return customers.cohort_retention(read_table(spark, data_dir, "stored_orders"))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime value, with cumulative revenue share and ABC class."""
    return customers.revenue_concentration(read_table(spark, data_dir, "stored_orders"))


def customer_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per known customer, combining order and web activity metrics."""
    tables = read_tables(
        spark, data_dir, "customer_lookup", "stored_orders", "stored_events"
    )
    return customers.activity_profile(*tables)
