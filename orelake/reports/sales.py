"""Sales reports by day, product and category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelake.entities import CANCELLED, COMPLETED, GUEST_CUSTOMER, RETURNED
from orelake.functions.money import money_or_zero, money_sum, safe_divide
from orelake.functions.text import empty_to_null, lower_trimmed_to_null
from orelake.operators.cooccurrence import top_cooccurring_items
from orelake.operators.joins import lookup_join
from orelake.operators.ranking import top
from orelake.plans.aggregates import completed, daily_sales
from orelake.schemas import MONEY
from orelake.scratch import materialize


def latest_daily_sales(
    orders: DataFrame, report_date: date, days: int = 30
) -> DataFrame:
    """Return daily sales for the most recent days with sales, newest first."""
    completed_orders = completed(orders).filter(F.col("order_date") <= report_date)
    latest_dates = top(
        completed_orders.select("order_date").distinct(), days, F.desc("order_date")
    )
    sales = daily_sales(
        completed_orders.join(
            F.broadcast(latest_dates.select("order_date")), "order_date"
        )
    )
    return top(sales, days, F.desc("sales_date"))


def rollup(orders: DataFrame, customers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate completed sales by month, category and segment, including all subtotals.

    Orders are pre-aggregated per customer to reduce the number of rows the cube expands.
    """

    def fill_unknown(value: Column) -> Column:
        return F.coalesce(value, F.lit("unknown"))

    sales_columns = ["order_id", "customer_id", "order_date", "product_name", "amount"]
    sales = completed(orders).select(*sales_columns)
    segments = customers.select("customer_id", "customer_segment")
    customer_totals = (
        lookup_join(sales, catalog.select("product_name", "category"), "product_name")
        .groupBy(
            F.date_format("order_date", "yyyy-MM").alias("sales_month"),
            fill_unknown(empty_to_null("category")).alias("category"),
            "customer_id",
        )
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    )
    return (
        lookup_join(customer_totals, segments, "customer_id")
        .withColumn(
            "customer_segment", fill_unknown(lower_trimmed_to_null("customer_segment"))
        )
        .cube("sales_month", "category", "customer_segment")
        .agg(
            F.grouping_id().cast("int").alias("summed_over"),
            F.sum("orders").alias("total_orders"),
            money_sum("revenue").alias("total_revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .select(
            "summed_over",
            "sales_month",
            "category",
            "customer_segment",
            "total_orders",
            "total_revenue",
            "unique_customers",
        )
    )


def product_trend(orders: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return product revenue for every day in a date range, with rolling and month-to-date totals.

    All steps after the first aggregation process at most one value per product and day.
    """
    sales = completed(orders).filter(F.col("order_date").between(start_date, end_date))
    revenue_by_day = F.map_from_entries(
        F.collect_list(F.struct("order_date", "revenue"))
    )
    daily_revenue = (
        sales.filter("product_name IS NOT NULL")
        .groupBy("product_name", "order_date")
        .agg(money_sum("amount").alias("revenue"))
        .groupBy("product_name")
        .agg(revenue_by_day.alias("by_day"))
        .withColumn(
            "sales_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .withColumn("revenue", money_or_zero(F.expr("by_day[sales_date]")))
        .drop("by_day")
    )
    product_window = Window.partitionBy("product_name").orderBy("sales_date")
    month_window = Window.partitionBy(
        "product_name", F.trunc("sales_date", "month")
    ).orderBy("sales_date")
    rolling_window = product_window.rowsBetween(-6, 0)
    return (
        daily_revenue.withColumn(
            "revenue_7d", F.sum("revenue").over(rolling_window).cast(MONEY)
        )
        .withColumn(
            "week_ratio",
            safe_divide("revenue_7d", F.lag("revenue_7d", 7).over(product_window)),
        )
        .withColumn(
            "revenue_month_to_date", F.sum("revenue").over(month_window).cast(MONEY)
        )
        .select(
            *daily_revenue.columns, "revenue_7d", "revenue_month_to_date", "week_ratio"
        )
    )


def status_rates(orders: DataFrame) -> DataFrame:
    """Compute order counts by status, lost revenue and return rate for each product."""
    status = F.col("status")
    num_completed, num_cancelled, num_returned = (
        F.count_if(status == s) for s in (COMPLETED, CANCELLED, RETURNED)
    )
    lost_revenue = F.sum(F.when(status.isin(CANCELLED, RETURNED), F.col("amount")))
    return orders.groupBy("product_name").agg(
        F.count("*").alias("total_orders"),
        num_completed.alias("completed_orders"),
        num_cancelled.alias("cancelled_orders"),
        num_returned.alias("returned_orders"),
        (F.count("*") - num_completed - num_cancelled - num_returned).alias(
            "other_orders"
        ),
        money_or_zero(lost_revenue).alias("lost_revenue"),
        safe_divide(num_returned, num_completed + num_returned).alias("return_rate"),
    )


def monthly_best_sellers(
    orders: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products per category and month, with revenue share and previous month's rank.

    Window partitions hold one row per catalog product or per month, regardless of order volume.
    """
    monthly_revenue = (
        completed(orders)
        .groupBy(F.trunc("order_date", "month").alias("sales_month"), "product_name")
        .agg(money_sum("amount").alias("revenue"))
    )
    categories = catalog.filter("category IS NOT NULL").select(
        "product_name", "category"
    )
    category_window = Window.partitionBy("sales_month", "category")
    product_window = Window.partitionBy("product_name").orderBy("sales_month")
    sold_last_month = F.lag("sales_month").over(product_window) == F.add_months(
        "sales_month", -1
    )
    return (
        lookup_join(monthly_revenue, categories, "product_name", "inner")
        .select(
            "sales_month",
            "category",
            F.row_number()
            .over(category_window.orderBy(F.desc("revenue"), "product_name"))
            .alias("place"),
            "product_name",
            "revenue",
            safe_divide("revenue", F.sum("revenue").over(category_window)).alias(
                "revenue_share"
            ),
        )
        .withColumn(
            "previous_place",
            F.when(sold_last_month, F.lag("place").over(product_window)),
        )
        .filter(F.col("place") <= top_n)
    )


def bought_together(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each product's top co-purchased products by shared customer count, with their lift."""
    purchases = materialize(
        completed(orders)
        .filter(
            (F.col("product_name") != "") & (F.col("customer_id") != GUEST_CUSTOMER)
        )
        .selectExpr("customer_id AS basket", "product_name AS item")
        .distinct()
    )
    num_customers = purchases.select("basket").distinct().count()
    expected_overlap = (
        F.col("item_baskets") / max(num_customers, 1) * F.col("partner_baskets")
    )
    return top_cooccurring_items(purchases, top_n).select(
        F.col("item").alias("product_name"),
        "place",
        F.col("partner").alias("other_product"),
        F.col("shared").alias("shared_customers"),
        safe_divide("shared", expected_overlap).alias("lift"),
    )
