"""Queries that join orders and events to the customer lookup and product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orelake.entities import EVENTS
from orelake.reports import lookups
from orelake.sources.dataset import read_tables


def orders_customer_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every order with its customer segment, sales area and product category."""
    tables = read_tables(
        spark, data_dir, "stored_orders", "customer_lookup", "product_catalog"
    )
    return lookups.enrich_orders(*tables)


def orders_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no match in the customer lookup, along with the likely customer ID."""
    orders, customers = read_tables(spark, data_dir, "stored_orders", "customer_lookup")
    return lookups.orders_of_unknown_customers(orders, customers)


def segment_user_events(
    spark: SparkSession, data_dir: str, segment: str = "business"
) -> DataFrame:
    """Return all events for users in a customer segment, without duplicating events."""
    events, customers = read_tables(spark, data_dir, "stored_events", "customer_lookup")
    return lookups.events_of_segment(events.select(*EVENTS.fields), customers, segment)


def customer_lookup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile customers across orders and the lookup, flagging any who ordered before signup."""
    orders, customers = read_tables(spark, data_dir, "stored_orders", "customer_lookup")
    return lookups.reconcile_customers(orders, customers)
