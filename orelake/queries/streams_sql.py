"""DuckDB reference SQL for the final streaming results, computed over all input in one batch."""

from orelake.queries.common_sql import (
    EVENT_CTES,
    EVENT_TIE_BREAKS,
    EVENT_VALUES,
    NEWEST_ORDER_FIRST,
    ORDER_CTES,
    ORDER_VALUES,
    build_daily_sales_sql,
)
from orelake.queries.ingestion_sql import LANDED_EVENTS

_LIVE_ORDERS = f"""{ORDER_CTES},
live_orders AS (
    SELECT * FROM valid_orders
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_ORDER_FIRST}))"""

_DEDUPLICATED_EVENTS = f"""{EVENT_CTES},
first_deliveries AS (
    SELECT event_id, {EVENT_VALUES}, ingestion_timestamp AS first_ingested_at FROM valid_events
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id ORDER BY ingestion_timestamp, {EVENT_TIE_BREAKS}))"""

ROWS_PER_LANDED_FILE = f"""
SELECT source_file, count(*) AS row_count, count(*) FILTER (is_corrupt) AS corrupt_count,
    count(DISTINCT event_id) AS distinct_event_ids
FROM ({LANDED_EVENTS}) GROUP BY source_file"""

LIVE_ORDERS = f"""
WITH {_LIVE_ORDERS}
SELECT order_id, {ORDER_VALUES}, ingestion_timestamp AS last_ingested_at FROM live_orders
UNION ALL
SELECT order_id, {ORDER_VALUES}, NULL FROM stored_orders ANTI JOIN live_orders USING (order_id)"""

LIVE_DAILY_SALES = f"WITH {_LIVE_ORDERS} {build_daily_sales_sql('live_orders')}"

UNIQUE_EVENTS = f"WITH {_DEDUPLICATED_EVENTS} SELECT * FROM first_deliveries"

HOURLY_FUNNEL = f"""
WITH {_DEDUPLICATED_EVENTS}
SELECT date_trunc('hour', event_timestamp) AS hour_start, event_type,
    count(*) FILTER (NOT is_late) AS event_count,
    count(DISTINCT user_id) FILTER (NOT is_late) AS unique_users,
    count(*) FILTER (is_late) AS late_count
FROM (
    SELECT *, first_ingested_at > event_timestamp + INTERVAL 72 HOUR AS is_late
    FROM first_deliveries)
GROUP BY ALL"""

USER_VISITS = f"""
WITH {_DEDUPLICATED_EVENTS},
marked AS (
    SELECT *, event_timestamp > INTERVAL 30 MINUTE
        + lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS opens_visit
    FROM first_deliveries),
numbered AS (
    SELECT *, count(*) FILTER (opens_visit) OVER (PARTITION BY user_id ORDER BY event_timestamp)
        AS visit_no
    FROM marked)
SELECT user_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
    count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM numbered GROUP BY user_id, visit_no"""

CHECKOUT_MATCHES = f"""
WITH {_DEDUPLICATED_EVENTS}
SELECT c.event_id AS checkout_event_id, c.user_id, c.event_timestamp AS checkout_at,
    p.event_id AS purchase_event_id, p.event_timestamp AS purchased_at
FROM (FROM first_deliveries WHERE event_type = 'checkout') c
LEFT JOIN (FROM first_deliveries WHERE event_type = 'purchase') p
    ON nullif(trim(p.session_id, ' '), '') = trim(c.session_id, ' ')
    AND p.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + INTERVAL 30 MINUTE
QUALIFY 1 = row_number() OVER (PARTITION BY c.event_id ORDER BY p.event_timestamp, p.event_id)"""
