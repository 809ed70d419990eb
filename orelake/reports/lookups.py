"""Reports that join orders and events to the customer lookup and the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelake.functions.money import money_or_zero
from orelake.functions.text import lower_trimmed_to_null, upper_trimmed
from orelake.operators.joins import lookup_join


def enrich_orders(
    orders: DataFrame, customers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Enrich every order with its customer segment, sales area and product category."""
    match_flag = F.lit(True)
    customer_lookup = customers.select(
        "customer_id",
        "customer_segment",
        "sales_area",
        match_flag.alias("customer_known"),
    )
    product_lookup = catalog.select(
        "product_name", "category", match_flag.alias("product_known")
    )
    order_columns = ["order_id", "customer_id", "order_date", "amount"]
    lookup_columns = ["customer_segment", "sales_area", "category"]
    enriched = lookup_join(
        orders.select(*order_columns, "product_name"), product_lookup, "product_name"
    )
    return (
        lookup_join(enriched.drop("product_name"), customer_lookup, "customer_id")
        .select(*order_columns, *lookup_columns, "customer_known", "product_known")
        .fillna(False)
    )


def orders_of_unknown_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Find orders with no matching customer, suggesting an ID differing only in case or padding."""
    known_ids = customers.select("customer_id")
    order_columns = ["order_id", "customer_id", "order_date", "amount"]
    unmatched = lookup_join(
        orders.select(*order_columns), known_ids, "customer_id", "left_anti"
    )
    normalized_id = upper_trimmed("customer_id").alias("folded")
    candidates = known_ids.groupBy(normalized_id).agg(
        F.min("customer_id").alias("likely_customer_id")
    )
    joined = lookup_join(unmatched.select("*", normalized_id), candidates, "folded")
    return joined.select(*order_columns, "likely_customer_id")


def events_of_segment(
    events: DataFrame, customers: DataFrame, segment: str
) -> DataFrame:
    """Filter events to a customer segment's users, without duplicating them for shared accounts."""
    segment_customers = customers.filter(
        lower_trimmed_to_null("customer_segment") == segment
    )
    user_ids = segment_customers.select("user_id").distinct()
    return lookup_join(events, user_ids, "user_id", "left_semi").select(*events.columns)


def reconcile_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile customers between orders and the lookup, flagging any who ordered before signup."""
    order_stats = orders.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("amount").alias("lifetime_value"),
        F.min("order_date").alias("first_order_date"),
    )
    customer_lookup = customers.select(
        "customer_id", "signup_date", F.lit(True).alias("is_listed")
    )
    presence = (
        F.when(F.isnull("is_listed"), "orders_only")
        .when(F.isnull("total_orders"), "lookup_only")
        .otherwise("both")
    )
    return order_stats.join(customer_lookup, "customer_id", "full").select(
        "customer_id",
        presence.alias("presence"),
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        money_or_zero("lifetime_value").alias("lifetime_value"),
        "first_order_date",
        "signup_date",
        F.expr(
            "coalesce(first_order_date < signup_date, false) AS ordered_before_signup"
        ),
    )
