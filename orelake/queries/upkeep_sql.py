"""DuckDB reference SQL for the table maintenance queries, excluding compaction file counts."""

from orelake.queries.common_sql import build_gold_metrics_sql

_OWNER_COLUMNS = {
    "customer_lookup": "customer_id",
    "bronze_orders": "customer_id",
    "stored_orders": "customer_id",
    "bronze_events": "user_id",
    "stored_events": "user_id",
}
_REMAINING = ",".join(
    f"""
remaining_{table_name} AS (FROM {table_name} ANTI JOIN erased_{owner_column} ON id = upper(trim({owner_column}, ' ')))"""
    for table_name, owner_column in _OWNER_COLUMNS.items()
)
_ROW_COUNTS = " UNION ALL".join(
    f"""
SELECT '{table_name}', (SELECT count(*) FROM {table_name}), count(*), NULL, NULL FROM remaining_{table_name}"""
    for table_name in _OWNER_COLUMNS
)

COUNTS_BEFORE_AND_AFTER_ERASURE = f"""
WITH people AS (
    SELECT upper(trim(customer_id, ' ')) AS customer, upper(trim(user_id, ' ')) AS account,
        sales_area
    FROM customer_lookup),
erased_customer_id AS (
    SELECT customer AS id FROM people
    WHERE sales_area = 'far isles' AND customer NOT IN ('', 'CU-00000000')),
erased_user_id AS (
    SELECT account AS id FROM people WHERE account NOT IN ('', 'U-00000000')
    EXCEPT SELECT account FROM people WHERE customer NOT IN (FROM erased_customer_id)),
{_REMAINING},
gold_before AS ({build_gold_metrics_sql("stored_orders", "stored_events")}),
gold_after AS ({build_gold_metrics_sql("remaining_stored_orders", "remaining_stored_events")})
SELECT table_name, (SELECT count(*) FROM gold_before WHERE gold_table = table_name) AS rows_before,
    count(gold_table) AS rows_after, coalesce(sum(record_count), 0)::BIGINT AS records_after,
    if(table_name = 'event_funnel', NULL, coalesce(sum(money_total), 0))::DECIMAL(18, 2)
        AS money_after
FROM (SELECT unnest(['daily_sales', 'customer_summary', 'event_funnel']) AS table_name)
LEFT JOIN gold_after ON gold_table = table_name
GROUP BY table_name
UNION ALL {_ROW_COUNTS}"""

ROWS_PER_PARTITION = """
SELECT table_name, partition_value, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM (
    SELECT 'stored_events' AS table_name, nullif(event_type, '') AS partition_value, event_id AS id
    FROM stored_events
    UNION ALL SELECT 'bronze_events', NULL, event_id FROM bronze_events
    UNION ALL SELECT 'run_log', NULL, log_id::VARCHAR FROM run_log)
GROUP BY table_name, partition_value"""
