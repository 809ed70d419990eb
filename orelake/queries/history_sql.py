"""DuckDB reference SQL for the history queries."""

from orelake.queries.common_sql import (
    MERGED_ORDERS,
    NEWEST_ORDER_FIRST,
    ORDER_CTES,
    ORDER_VALUES,
    build_order_ctes,
)

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM t.{name} THEN '{name}' END"
    for name in ORDER_VALUES.split(", ")
)
_EARLY_LOADS = (
    "(FROM bronze_orders WHERE ingestion_timestamp <= TIMESTAMP '2024-07-15 12:00:00')"
)

ORDER_CHANGES = f"""
WITH {ORDER_CTES},
updates AS (
    SELECT order_id, concat_ws(',', {_DIFFERING_COLUMNS}) AS changed_columns
    FROM silver_orders s JOIN stored_orders t USING (order_id) WHERE changed_columns <> '')
SELECT order_id, 'update_before' AS change_type, {ORDER_VALUES}, changed_columns
FROM stored_orders JOIN updates USING (order_id)
UNION ALL
SELECT order_id, 'update_after', {ORDER_VALUES}, changed_columns
FROM silver_orders JOIN updates USING (order_id)
UNION ALL
SELECT order_id, 'insert', {ORDER_VALUES}, NULL
FROM silver_orders ANTI JOIN stored_orders USING (order_id)"""

ORDERS_IN_MID_JULY = f"""
WITH earlier AS (
    WITH {build_order_ctes(_EARLY_LOADS)}, {MERGED_ORDERS}
    SELECT order_id, {ORDER_VALUES} FROM merged_orders),
latest AS (WITH {ORDER_CTES}, {MERGED_ORDERS} SELECT order_id, {ORDER_VALUES} FROM merged_orders)
SELECT s.*, concat_ws(',', {_DIFFERING_COLUMNS}) <> '' AS changed_since
FROM earlier s LEFT JOIN latest t USING (order_id)"""

ORDER_VERSIONS = f"""
WITH {ORDER_CTES},
per_load AS (
    SELECT *, struct_pack({ORDER_VALUES}) AS content FROM valid_orders
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, ingestion_timestamp ORDER BY {NEWEST_ORDER_FIRST})),
openers AS (
    SELECT * FROM per_load QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY order_id ORDER BY ingestion_timestamp))
SELECT order_id, (row_number() OVER w)::INT AS version_no, {ORDER_VALUES},
    ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER w AS valid_to,
    valid_to IS NULL AS is_current
FROM openers WINDOW w AS (PARTITION BY order_id ORDER BY ingestion_timestamp)"""

SALES_RESTATEMENTS = f"""
WITH {ORDER_CTES},
states AS (
    SELECT order_id, order_date, amount, status, TIMESTAMP '-infinity' AS since FROM stored_orders
    UNION ALL
    SELECT order_id, order_date, amount, status, ingestion_timestamp FROM valid_orders
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, ingestion_timestamp ORDER BY {NEWEST_ORDER_FIRST})),
periods AS (SELECT *, lead(since) OVER (PARTITION BY order_id ORDER BY since) AS ended FROM states),
bookings AS (
    SELECT since AS ingestion_timestamp, order_date AS sales_date, 1 AS n, amount
    FROM periods WHERE status = 'COMPLETED'
    UNION ALL
    SELECT ended, order_date, -1, -amount
    FROM periods WHERE status = 'COMPLETED' AND ended IS NOT NULL),
figures AS (
    SELECT ingestion_timestamp, sales_date, sum(n)::BIGINT AS orders_change,
        sum(amount)::DECIMAL(18, 2) AS revenue_change,
        (sum(sum(n)) OVER w)::BIGINT AS total_orders,
        (sum(sum(amount)) OVER w)::DECIMAL(18, 2) AS total_revenue
    FROM bookings GROUP BY ingestion_timestamp, sales_date
    WINDOW w AS (PARTITION BY sales_date ORDER BY ingestion_timestamp))
SELECT * FROM figures
WHERE isfinite(ingestion_timestamp) AND (orders_change <> 0 OR revenue_change <> 0)"""
