"""Web analytics queries for sessions, navigation and audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orelake.reports import audience, navigation, sessions
from orelake.sources.dataset import read_table, read_tables


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts and conversion rates for the five ordered funnel steps."""
    return sessions.ordered_funnel(read_table(spark, data_dir, "stored_events"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its time range, users, entry and exit pages, and outcome."""
    return sessions.summary(read_table(spark, data_dir, "stored_events"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session carts with no purchase within 24 hours, with the last product viewed."""
    return sessions.abandoned_carts(read_table(spark, data_dir, "stored_events"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and median duration of each page-to-page transition."""
    return navigation.transitions(read_table(spark, data_dir, "stored_events"))


def page_importance(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each page's PageRank from observed page transitions."""
    return navigation.importance(
        read_table(spark, data_dir, "stored_events"), iterations
    )


def page_purchase_probability(
    spark: SparkSession, data_dir: str, moves: int = 15
) -> DataFrame:
    """Estimate the probability of a purchase within `moves` transitions from each page."""
    return navigation.purchase_probability(
        read_table(spark, data_dir, "stored_events"), moves
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of daily, weekly and monthly active users and new users per day."""
    return audience.active_users(read_table(spark, data_dir, "stored_events"))


def order_campaign_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Attribute each completed order to its last-touch campaign within the lookback window."""
    tables = read_tables(
        spark, data_dir, "stored_orders", "stored_events", "customer_lookup"
    )
    return audience.campaign_attribution(*tables, lookback_days)


def product_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, unique viewers, completed orders and revenue for each catalog product."""
    tables = read_tables(
        spark, data_dir, "product_catalog", "stored_events", "stored_orders"
    )
    return audience.view_conversion(*tables)


def user_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group device and account IDs that share sessions so each household is counted once."""
    return audience.identity_groups(read_table(spark, data_dir, "stored_events"))
