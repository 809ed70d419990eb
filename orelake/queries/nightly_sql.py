"""DuckDB reference SQL for the nightly pipeline runs."""

from orelake.queries.common_sql import (
    MERGED_ORDERS,
    build_customer_summary_sql,
    build_daily_sales_sql,
    build_event_funnel_sql,
    build_event_ctes,
    build_gold_metrics_sql,
    build_order_ctes,
)
from orelake.queries.ingestion_sql import (
    LANDED_EVENTS,
    LANDED_ORDERS,
    SOURCE_UNION_CTES,
)

_LOADED = "* EXCLUDE (is_corrupt, layer), TIMESTAMP '2024-08-05 01:00:00' AS ingestion_timestamp"
_NEW_LOADS = f"""
new_orders AS (SELECT {_LOADED} FROM ({LANDED_ORDERS})),
new_events AS (SELECT {_LOADED} FROM ({LANDED_EVENTS}))"""

GOLD_AFTER_DAILY_RUN = f"""
WITH {_NEW_LOADS},
all_orders AS (
    FROM bronze_orders
    UNION ALL BY NAME FROM new_orders ANTI JOIN bronze_orders USING (source_file)),
all_events AS (
    FROM bronze_events
    UNION ALL BY NAME FROM new_events ANTI JOIN bronze_events USING (source_file)),
{build_order_ctes("all_orders")}, {build_event_ctes("all_events")}, {MERGED_ORDERS}
{build_gold_metrics_sql("merged_orders", "silver_events")}"""

LOG_OF_RESTARTED_RUN = f"""
WITH {_NEW_LOADS}, {build_order_ctes("new_orders")}, {build_event_ctes("new_events")},
steps (step_no, layer, entity, table_rows, time_column, unreadable) AS (
    SELECT 1, 'bronze', 'orders', count(*), NULL, 0 FROM new_orders
    UNION ALL SELECT 2, 'bronze', 'events', count(*), NULL, 0 FROM new_events
    UNION ALL SELECT 3, 'silver', 'orders', count(order_date), 'order_date',
        count(*) - count(order_date) FROM newest_orders
    UNION ALL SELECT 4, 'silver', 'events', count(event_timestamp), 'event_timestamp',
        count(*) - count(event_timestamp) FROM newest_events
    UNION ALL SELECT 5, 'gold', 'daily_sales', count(*), NULL, 0
        FROM ({build_daily_sales_sql("silver_orders")})
    UNION ALL SELECT 6, 'gold', 'customer_summary', count(*), NULL, 0
        FROM ({build_customer_summary_sql("silver_orders")})
    UNION ALL SELECT 7, 'gold', 'event_funnel', count(*), NULL, 0
        FROM ({build_event_funnel_sql("silver_events")})),
tried AS (SELECT *, min(step_no) FILTER (unreadable > 0) OVER () AS failed_step FROM steps)
SELECT if(step_no >= failed_step, 2, 1) AS attempt, step_no, layer, entity, 'SUCCESS' AS status,
    table_rows AS rows_processed, NULL::VARCHAR AS error_message
FROM tried
UNION ALL
SELECT 1, step_no, layer, entity, 'FAILED', NULL,
    format('Null check FAILED: {{}} has {{}} (silver {{}})', time_column, unreadable, entity)
FROM tried WHERE step_no = failed_step"""


def _versions(entity: str, key: str, snapshot_cols: str) -> str:
    """Build CTEs for each record's snapshot and nightly upsert versions, with gold timestamps."""
    return f"""
{entity}_versions AS (
    SELECT *, lead(night) OVER (PARTITION BY {key} ORDER BY night) AS replaced_at
    FROM (
        SELECT {snapshot_cols}, TIMESTAMP '2024-07-01 01:00:00' AS night FROM stored_{entity}
        UNION ALL BY NAME
        SELECT * EXCLUDE (raw), CASE
            WHEN ingestion_timestamp <= '2024-08-03 01:00:00' THEN TIMESTAMP '2024-08-03 01:00:00'
            WHEN ingestion_timestamp <= '2024-08-04 01:00:00' THEN TIMESTAMP '2024-08-04 01:00:00'
            ELSE TIMESTAMP '2024-08-05 01:00:00' END AS night
        FROM silver_{entity}
        QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY {key}, night))),
final_{entity} AS (FROM {entity}_versions WHERE replaced_at IS NULL)"""


GOLD_AFTER_INCREMENTAL_NIGHTS = f"""
WITH {SOURCE_UNION_CTES},
all_orders AS (
    FROM bronze_orders
    UNION ALL BY NAME FROM pooled_orders ANTI JOIN bronze_orders USING (source_file)),
all_events AS (
    FROM bronze_events
    UNION ALL BY NAME FROM pooled_events ANTI JOIN bronze_events USING (source_file)),
{build_order_ctes("all_orders", "order_id, ingestion_timestamp")},
{build_event_ctes("all_events", "event_id, ingestion_timestamp")},
{_versions("orders", "order_id", "*")},
{_versions("events", "event_id", "* REPLACE (nullif(event_type, '') AS event_type)")},
touches (gold_table, group_key, night, replaced_at) AS (
    SELECT 'daily_sales', order_date::VARCHAR, night, replaced_at FROM orders_versions
    UNION ALL SELECT 'customer_summary', customer_id, night, replaced_at FROM orders_versions
    UNION ALL SELECT 'event_funnel', event_type, night, replaced_at FROM events_versions)
SELECT g.*, max(coalesce(replaced_at, night)) AS gold_time
FROM ({build_gold_metrics_sql("final_orders", "final_events")}) g
JOIN touches t ON t.gold_table = g.gold_table AND t.group_key IS NOT DISTINCT FROM g.group_key
GROUP BY ALL"""
