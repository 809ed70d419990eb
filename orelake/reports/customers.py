"""Customer reports: lifetime value, RFM scores, cohort retention and activity profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelake.functions.money import money_or_zero, money_sum, safe_divide
from orelake.functions.text import trim_to_null
from orelake.operators.joins import lookup_join
from orelake.operators.ordered import with_running_sums
from orelake.operators.ranking import top
from orelake.plans.aggregates import completed
from orelake.schemas import MONEY
from orelake.scratch import materialize

_TOP_SCORE = 5


def most_valuable(orders: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top `limit` customers by lifetime value."""
    totals = orders.groupBy("customer_id").agg(
        money_sum("amount").alias("lifetime_value"),
        F.count("*").alias("total_orders"),
        F.max("order_date").alias("last_order_date"),
    )
    return top(totals, limit, F.desc("lifetime_value"), "customer_id")


def recency_frequency_spend(orders: DataFrame, report_date: date) -> DataFrame:
    """Return each customer's days since last order, order count and spend as of `report_date`."""
    return (
        orders.filter(F.col("order_date") <= report_date)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(report_date), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            money_sum("amount").alias("spend"),
        )
    )


def rfm_scores(orders: DataFrame, report_date: date) -> DataFrame:
    """Score customers from 1 to 5 by quintile of recency, frequency and spend.

    To avoid ranking every customer, a running count over each metric's distinct values gives
    the minimum value for each score. Customers are then scored against those fifteen thresholds.
    """
    customers = materialize(recency_frequency_spend(completed(orders), report_date))
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend"),
    }
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    unpivoted = customers.unpivot([], metric_columns, "measure", "merit")
    histogram = materialize(unpivoted.groupBy("measure", "merit").count())
    quintile_index = F.expr(
        f"{_TOP_SCORE} * (running_customers - count) div total_customers"
    )
    thresholds = (
        with_running_sums(
            histogram, ["measure"], ["merit"], {"customers": F.col("count")}
        )
        .groupBy("measure", (quintile_index + 1).alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def score_metric(name: str) -> Column:
        scores = [
            F.when(metrics[name] >= t.least, t.score)
            for t in thresholds
            if t.measure == name
        ]
        return F.array_max(F.array(F.lit(1), *scores)).alias(name)

    return customers.select("*", *map(score_metric, metrics))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Both windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    return (
        completed(orders)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("active_customers"), money_sum("amount").alias("revenue")
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_divide("active_customers", cohort_size).alias("retention"),
            "revenue",
            F.sum("revenue")
            .over(cohort_window)
            .cast(MONEY)
            .alias("cumulative_revenue"),
        )
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank all customers by lifetime value, with a running total and ABC classification.

    Class A covers the customers needed to reach 80% of total revenue, and class B those up to 95%.
    """
    totals = orders.groupBy("customer_id").agg(
        money_sum("amount").alias("lifetime_value")
    )
    totals = materialize(totals).withColumn("highest_first", -F.col("lifetime_value"))
    sum_columns = {"customers": F.lit(1), "value": F.col("lifetime_value")}
    value_class = """CASE
        WHEN (running_value - lifetime_value) * 100 < total_value * 80 THEN 'A'
        WHEN (running_value - lifetime_value) * 100 < total_value * 95 THEN 'B'
        ELSE 'C' END"""
    return with_running_sums(
        totals, [], ["highest_first", "customer_id"], sum_columns
    ).select(
        "customer_id",
        F.col("running_customers").alias("place"),
        "lifetime_value",
        F.col("running_value").cast(MONEY).alias("cumulative_value"),
        safe_divide("running_value", "total_value").alias("cumulative_share"),
        F.expr(value_class).alias("value_class"),
    )


def activity_profile(
    customers: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per known customer with order and web activity metrics."""
    sort_key = F.struct(-F.col("orders"), "product_name")
    top_product = F.min(F.when(F.isnotnull("product_name"), sort_key))
    order_stats = (
        orders.groupBy("customer_id", "product_name")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("amount").alias("lifetime_value"),
            top_product["product_name"].alias("top_product"),
        )
    )
    # Distinct order dates leave at most one row per customer per day, bounding the median's state.
    prev_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    order_gaps = (
        orders.select("customer_id", "order_date")
        .distinct()
        .withColumn("gap", F.datediff("order_date", prev_date))
        .groupBy("customer_id")
        .agg(F.median("gap").alias("median_gap_days"))
    )
    event_stats = (
        events.withColumn("session_id", trim_to_null("session_id"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("session_id").alias("session_count"),
            F.max("event_timestamp").alias("last_seen_at"),
        )
    )
    return (
        lookup_join(customers.select("customer_id", "user_id"), event_stats, "user_id")
        .join(order_stats, "customer_id", "left")
        .join(order_gaps, "customer_id", "left")
        .fillna(0, ["total_orders", "event_count", "session_count"])
        .select(
            "customer_id",
            "total_orders",
            money_or_zero("lifetime_value").alias("lifetime_value"),
            "top_product",
            "median_gap_days",
            "event_count",
            "session_count",
            "last_seen_at",
        )
    )
