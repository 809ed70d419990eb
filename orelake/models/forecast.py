"""Forecast daily order counts per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orelake.operators.joins import lookup_join
from orelake.plans.aggregates import completed
from orelake.scratch import materialize

BASELINE_DAYS = 28

# A day's weight in the category level decays exponentially, with a half-life of eight weeks.
_HALF_LIFE_DAYS = 56


def forecast_orders(
    orders: DataFrame,
    catalog: DataFrame,
    history_start: date,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Forecast completed orders per category from `start_date` to `end_date` using earlier days.

    The forecast is the category level times a weekday seasonality weight. The weights are pooled
    across categories, since small categories have too few orders to estimate their own, and use
    medians so that a one-off promotion is not treated as a weekly pattern. A flat baseline and
    the actual counts are returned for comparison.
    """
    daily_counts = materialize(_daily_counts(orders, catalog, history_start, end_date))
    age_days = F.datediff(F.lit(start_date), "sales_date")
    weekday_weights = (
        daily_counts.filter(age_days > 0)
        .groupBy("weekday", "sales_date")
        .agg(F.sum("actual_orders").alias("orders"))
        .groupBy("weekday")
        .agg((F.median("orders") + 0.5).alias("weight"))
    )
    category_window = Window.partitionBy("category")
    decay = F.when(age_days > 0, F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    level = F.try_divide(
        F.sum(decay * F.col("actual_orders")).over(category_window),
        F.sum(decay * F.col("weight")).over(category_window),
    )
    recent_orders = F.when(
        age_days.between(1, BASELINE_DAYS), F.col("actual_orders")
    ).otherwise(0)
    # Both stay small: the broadcast has seven rows, and each window partition one row per day.
    return (
        daily_counts.join(F.broadcast(weekday_weights), "weekday", "left")
        .select(
            "category",
            "sales_date",
            "actual_orders",
            (F.sum(recent_orders).over(category_window) / BASELINE_DAYS).alias(
                "baseline_orders"
            ),
            F.coalesce(level * F.col("weight"), F.lit(0.0)).alias("forecast_orders"),
        )
        .filter(F.col("sales_date") >= start_date)
    )


def _daily_counts(
    orders: DataFrame, catalog: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count completed orders per category and day, filling missing days with zero."""
    products = catalog.filter("category IS NOT NULL").select("product_name", "category")
    product_counts = (
        completed(orders)
        .filter(F.col("order_date").between(start_date, end_date))
        .groupBy("product_name", F.col("order_date").alias("sales_date"))
        .count()
    )
    date_spine = F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    zero_counts = (
        products.select("category").distinct().select("category", date_spine, F.lit(0))
    )
    return (
        lookup_join(product_counts, products, "product_name", "inner")
        .select("category", "sales_date", "count")
        .union(zero_counts)
        .groupBy("category", "sales_date", F.weekday("sales_date").alias("weekday"))
        .agg(F.sum("count").alias("actual_orders"))
    )
