"""Queries that aggregate sales by day, product and category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orelake.reports import sales
from orelake.sources.dataset import read_table, read_tables


def latest_sales_days(
    spark: SparkSession,
    data_dir: str,
    report_date: date = date(2024, 6, 30),
    days: int = 30,
) -> DataFrame:
    """Return daily sales for the most recent sales dates up to the report date, newest first."""
    return sales.latest_daily_sales(
        read_table(spark, data_dir, "stored_orders"), report_date, days
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed sales by month, category and customer segment, with all subtotals."""
    tables = read_tables(
        spark, data_dir, "stored_orders", "customer_lookup", "product_catalog"
    )
    return sales.rollup(*tables)


def product_sales_trend(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2024, 6, 30),
) -> DataFrame:
    """Return product revenue for every day in range with rolling 7-day and month-to-date totals."""
    return sales.product_trend(
        read_table(spark, data_dir, "stored_orders"), first, last
    )


def product_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts by status, lost revenue and return rate for each product."""
    return sales.status_rates(read_table(spark, data_dir, "stored_orders"))


def top_products_by_month(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top products per category and month, with revenue share and prior-month rank."""
    orders, catalog = read_tables(spark, data_dir, "stored_orders", "product_catalog")
    return sales.monthly_best_sellers(orders, catalog, places)


def product_affinity(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the top co-purchased products for each product, ranked by shared customer count."""
    return sales.bought_together(read_table(spark, data_dir, "stored_orders"), places)
