"""DuckDB reference SQL for the gold queries."""

from orelake.queries.common_sql import (
    MERGED_ORDERS,
    ORDER_CTES,
    build_customer_summary_sql,
    build_daily_sales_sql,
    build_event_funnel_sql,
    build_gold_metrics_sql,
)

DAILY_SALES = build_daily_sales_sql("stored_orders")
CUSTOMER_SUMMARY = build_customer_summary_sql("stored_orders")
EVENT_FUNNEL = build_event_funnel_sql("stored_events")

SERVING_METRICS = f"""
SELECT * FROM ({build_gold_metrics_sql("stored_orders", "stored_events")})
WHERE length(group_key) <= if(gold_table = 'customer_summary', 50, 100)"""


def _build_refresh_sql(
    before_sql: str, after_sql: str, key: str, group_column: str
) -> str:
    return f"""
WITH {ORDER_CTES}, {MERGED_ORDERS},
touched AS (
    SELECT {group_column} FROM silver_orders
    UNION
    SELECT {group_column} FROM stored_orders SEMI JOIN silver_orders USING (order_id))
SELECT *, CASE
    WHEN {key} NOT IN (FROM touched) THEN 'kept'
    WHEN {key} IN (SELECT {key} FROM ({before_sql})) THEN 'updated'
    ELSE 'inserted' END AS merge_action
FROM ({after_sql})"""


REFRESHED_DAILY_SALES = _build_refresh_sql(
    DAILY_SALES, build_daily_sales_sql("merged_orders"), "sales_date", "order_date"
)
REFRESHED_CUSTOMER_SUMMARY = _build_refresh_sql(
    CUSTOMER_SUMMARY,
    build_customer_summary_sql("merged_orders"),
    "customer_id",
    "customer_id",
)
