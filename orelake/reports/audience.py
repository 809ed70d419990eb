"""Audience reports: active users, campaign attribution, conversion and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orelake.entities import GUEST_USER
from orelake.functions.money import money_or_zero, safe_divide
from orelake.functions.web import campaign_of, url_path
from orelake.operators.dedupe import deduplicate_by_key
from orelake.operators.graph import connected_components
from orelake.operators.joins import lookup_join
from orelake.plans.aggregates import completed
from orelake.reports.sessions import EVENT_ORDER, get_session_events, is_type
from orelake.scratch import materialize

_ACTIVITY_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def active_users(events: DataFrame) -> DataFrame:
    """Return exact DAU, WAU, MAU and new user counts for each day with events.

    Each user is counted once per date, based on their most recent active day. This turns
    sliding-window distinct counts into sums over (day, days until the next visit), a table
    whose size is bounded by the date range.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    max_window_days = max(_ACTIVITY_DAYS.values())
    activity_spans = (
        events.select("user_id", F.to_date("event_timestamp").alias("day"))
        .distinct()
        .select(
            "day",
            F.least(
                F.datediff(F.lead("day").over(user_window), "day"),
                F.lit(max_window_days),
            ).alias("span"),
            F.isnull(F.lag("day").over(user_window)).alias("is_new"),
        )
        .groupBy("day", "span")
        .agg(F.count("*").alias("users"), F.count_if("is_new").alias("new_users"))
    )
    active_user_aggs = [
        F.expr(f"sum(if(age < {window_days}, users, 0)) AS {name}")
        for name, window_days in _ACTIVITY_DAYS.items()
    ]
    return (
        activity_spans.withColumn("age", F.expr("explode(sequence(0, span - 1))"))
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(*active_user_aggs, F.expr("sum(if(age = 0, new_users, 0)) AS new_users"))
        .filter("daily_users > 0")
    )


def campaign_attribution(
    orders: DataFrame, events: DataFrame, customers: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Attribute each completed order to its last-touch campaign within the lookback window.

    Each user's last touch per day is exploded over the dates on which it remains their latest.
    An order then joins to at most one row, whereas a range join would match every touch.
    """
    touches = events.filter(F.col("page_url").contains("utm_campaign=")).select(
        "user_id",
        F.to_date("event_timestamp").alias("day"),
        *EVENT_ORDER,
        campaign_of("page_url").alias("campaign"),
    )
    daily_last_touches = deduplicate_by_key(
        touches.filter("campaign IS NOT NULL"), ["user_id", "day"], EVENT_ORDER
    )
    next_touch_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    last_valid_day = F.least(
        F.date_add("day", lookback_days), F.date_sub(next_touch_day, 1)
    )
    attribution_lookup = daily_last_touches.withColumn(
        "last_day", last_valid_day
    ).selectExpr(
        "user_id",
        "explode(sequence(day, last_day)) AS order_date",
        "campaign",
        "event_id AS touch_event_id",
        "event_timestamp AS touched_at",
    )
    sales = completed(orders).select("order_id", "customer_id", "order_date", "amount")
    sales = lookup_join(
        sales, customers.select("customer_id", "user_id"), "customer_id"
    )
    return lookup_join(
        sales, materialize(attribution_lookup), ["user_id", "order_date"]
    ).select(
        "order_id", "order_date", "amount", "campaign", "touch_event_id", "touched_at"
    )


def view_conversion(
    catalog: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return page views, unique viewers, completed orders and revenue for each product."""
    views = (
        events.filter(is_type("product_view"))
        .groupBy(url_path("page_url").alias("page_path"))
        .agg(
            F.count("*").alias("view_count"),
            F.count_distinct("user_id").alias("viewer_count"),
        )
    )
    sales = (
        completed(orders)
        .groupBy("product_name")
        .agg(F.count("*").alias("completed_orders"), F.sum("amount").alias("revenue"))
    )
    count_columns = ["view_count", "viewer_count", "completed_orders"]
    return (
        lookup_join(catalog, views, "page_path")
        .join(sales, "product_name", "left")
        .fillna(0, count_columns)
        .select(
            "product_name",
            "category",
            *count_columns,
            money_or_zero("revenue").alias("revenue"),
            safe_divide("completed_orders", "view_count").alias("orders_per_view"),
        )
    )


def identity_groups(events: DataFrame) -> DataFrame:
    """Group user IDs connected through shared sessions. The guest ID is never linked to others.

    Each user in a session is linked to the session's minimum user ID, which yields the same
    connected components as linking all pairs.
    """
    non_guest_events = get_session_events(events).filter(F.col("user_id") != GUEST_USER)
    session_users = materialize(
        non_guest_events.select("session_id", "user_id").distinct()
    )
    session_stats = session_users.groupBy("session_id").agg(
        F.min("user_id").alias("least"), F.count("*").alias("users")
    )
    edges = lookup_join(
        session_users, session_stats.filter("users > 1"), "session_id", "inner"
    )
    non_root_users = connected_components(edges.select("user_id", "least")).toDF(
        "user_id", "group_id"
    )

    group_sizes = non_root_users.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    users = events.select("user_id").distinct().join(non_root_users, "user_id", "left")
    users = users.withColumn("group_id", F.coalesce("group_id", "user_id"))
    user_groups = lookup_join(users, group_sizes, "group_id").fillna({"group_size": 1})
    return user_groups.select("user_id", "group_id", "group_size")
