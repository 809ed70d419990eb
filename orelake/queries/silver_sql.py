"""DuckDB reference SQL for the silver queries."""

from orelake.queries.common_sql import (
    EVENT_CTES,
    EVENT_VALUES,
    MERGED_EVENTS,
    MERGED_ORDERS,
    ORDER_CTES,
    ORDER_VALUES,
    build_event_ctes,
    build_order_ctes,
)
from orelake.queries.ingestion_sql import SOURCE_UNION_CTES

CLEAN_ORDERS = f"""
WITH {ORDER_CTES} SELECT order_id, {ORDER_VALUES}, 'silver' AS layer FROM silver_orders"""

CLEAN_EVENTS = f"""
WITH {EVENT_CTES} SELECT event_id, {EVENT_VALUES}, 'silver' AS layer FROM silver_events"""

UPSERTED_ORDERS = f"WITH {ORDER_CTES}, {MERGED_ORDERS} SELECT * FROM merged_orders"

UPSERTED_EVENTS = f"WITH {EVENT_CTES}, {MERGED_EVENTS} SELECT * FROM merged_events"

IDEMPOTENT_UPSERTED_ORDERS = f"""
WITH {ORDER_CTES},
delivered AS (
    SELECT order_id, struct_pack({ORDER_VALUES}) AS fresh, ingestion_timestamp FROM silver_orders),
held AS (SELECT order_id, struct_pack({ORDER_VALUES}) AS old, silver_timestamp FROM stored_orders),
judged AS (
    SELECT *, CASE
        WHEN ingestion_timestamp IS NULL THEN 'kept'
        WHEN silver_timestamp IS NULL THEN 'inserted'
        WHEN ingestion_timestamp <= silver_timestamp THEN 'stale'
        WHEN fresh IS NOT DISTINCT FROM old THEN 'unchanged'
        ELSE 'updated' END AS merge_action
    FROM delivered FULL JOIN held USING (order_id))
SELECT order_id, old.*, silver_timestamp, merge_action
FROM judged WHERE merge_action NOT IN ('inserted', 'updated')
UNION ALL
SELECT order_id, fresh.*, ingestion_timestamp, merge_action
FROM judged WHERE merge_action IN ('inserted', 'updated')"""

_FIRST_RUN = "TIMESTAMP '2024-07-15 12:00:00'"
_SECOND_RUN = "TIMESTAMP '2024-08-01 00:00:00'"

ORDERS_AFTER_TWO_RUNS = f"""
WITH {build_order_ctes(per="order_id, ingestion_timestamp")}
SELECT order_id, {ORDER_VALUES},
    if(ingestion_timestamp <= {_FIRST_RUN}, {_FIRST_RUN}, {_SECOND_RUN}) AS silver_timestamp
FROM silver_orders
QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY order_id)
UNION ALL FROM stored_orders ANTI JOIN silver_orders USING (order_id)"""

_MERGED_RECORDS = f"""{MERGED_ORDERS}, {MERGED_EVENTS},
merged_records AS (
    SELECT 'orders' AS entity, order_id AS record_id, customer_id AS owner_id,
        order_date::TIMESTAMP AS occurred_at, product_name AS item, status AS kind, amount,
        NULL::VARCHAR AS session_id, merge_action
    FROM merged_orders
    UNION ALL
    SELECT 'events', event_id, user_id, event_timestamp, page_url, event_type, NULL, session_id,
        merge_action
    FROM merged_events)"""

RECORDS_OF_ALL_SOURCES = f"""
WITH {SOURCE_UNION_CTES}, {build_order_ctes("pooled_orders")}, {build_event_ctes("pooled_events")}, {_MERGED_RECORDS},
winners (entity, record_id, file_path) AS (
    SELECT 'orders', order_id, source_file FROM silver_orders
    UNION ALL SELECT 'events', event_id, source_file FROM silver_events)
SELECT merged_records.*, folder
FROM merged_records LEFT JOIN winners USING (entity, record_id)
LEFT JOIN landing_files USING (file_path)"""

# Bronze rows with the fallback date and timestamp formats normalized to the standard ones.
_REPAIRED_ORDERS = r"""(SELECT * REPLACE (
    regexp_replace(trim(order_date, ' '), '^(\d{4})/(\d\d)/(\d\d)$', '\1-\2-\3') AS order_date)
    FROM bronze_orders)"""
_REPAIRED_EVENTS = r"""(SELECT * REPLACE (
    CASE WHEN regexp_full_match(event_timestamp, ' *\d{13} *')
        THEN epoch_ms(event_timestamp::BIGINT)::VARCHAR ELSE event_timestamp END AS event_timestamp)
    FROM bronze_events)"""

REPAIRED_RECORDS = f"""
WITH usual AS (WITH {ORDER_CTES}, {EVENT_CTES}, {_MERGED_RECORDS}
    SELECT * EXCLUDE (merge_action) FROM merged_records),
mended AS (WITH {build_order_ctes(_REPAIRED_ORDERS)}, {build_event_ctes(_REPAIRED_EVENTS)}, {_MERGED_RECORDS}
    SELECT * EXCLUDE (merge_action) FROM merged_records)
SELECT changed.*, if(usual.record_id IS NULL, 'inserted', 'updated') AS replay_action
FROM (FROM mended EXCEPT FROM usual) changed LEFT JOIN usual USING (entity, record_id)"""

PARTITION_MOVEMENTS = f"""
WITH {ORDER_CTES}, {MERGED_ORDERS},
changes AS (
    SELECT s.order_date AS new_date, t.order_date AS old_date
    FROM silver_orders s LEFT JOIN stored_orders t USING (order_id)),
touched AS (SELECT new_date AS d FROM changes UNION SELECT old_date FROM changes)
SELECT d AS order_date,
    (SELECT count(*) FROM stored_orders o WHERE o.order_date = d) AS rows_before,
    (SELECT count(*) FROM changes WHERE new_date = d AND old_date IS NULL) AS inserted_rows,
    (SELECT count(*) FROM changes WHERE new_date = d AND old_date = d) AS updated_rows,
    (SELECT count(*) FROM changes WHERE new_date = d AND old_date <> d) AS moved_in_rows,
    (SELECT count(*) FROM changes WHERE new_date <> d AND old_date = d) AS moved_out_rows,
    (SELECT count(*) FROM merged_orders o WHERE o.order_date = d) AS rows_after
FROM touched WHERE d IS NOT NULL"""

BACKFILLED_WEEK = f"""
WITH {EVENT_CTES},
afterwards AS (
    SELECT event_timestamp, user_id, true AS was_stored FROM stored_events
    UNION ALL
    SELECT event_timestamp, user_id, false
    FROM silver_events ANTI JOIN stored_events USING (event_id))
SELECT event_timestamp::DATE AS event_date, count(*) FILTER (was_stored) AS rows_before,
    count(*) FILTER (NOT was_stored) AS rows_added, count(*) AS rows_after,
    count(DISTINCT user_id) FILTER (was_stored) AS users_before,
    count(DISTINCT user_id) AS users_after
FROM afterwards WHERE event_date BETWEEN DATE '2024-06-24' AND DATE '2024-06-30'
GROUP BY event_date"""

QUALITY_GATE = f"""
WITH {ORDER_CTES}, {EVENT_CTES},
candidates (entity, stage, n, nulls, repeats) AS (
    SELECT 'orders', 'before_quarantine', count(*), count(*) - count(order_date),
        count(*) - count(DISTINCT order_id) FROM newest_orders
    UNION ALL
    SELECT 'orders', 'after_quarantine', count(*), count(*) - count(order_date),
        count(*) - count(DISTINCT order_id) FROM silver_orders
    UNION ALL
    SELECT 'events', 'before_quarantine', count(*), count(*) - count(event_timestamp),
        count(*) - count(DISTINCT event_id) FROM newest_events
    UNION ALL
    SELECT 'events', 'after_quarantine', count(*), count(*) - count(event_timestamp),
        count(*) - count(DISTINCT event_id) FROM silver_events),
checks AS (
    SELECT entity, stage, unnest(['row_count', 'nulls', 'duplicates', 'schema']) AS check_name,
        unnest([n, nulls, repeats, 0]) AS observed, unnest([needed, 0, 0, 0]) AS threshold
    FROM (SELECT *, max(n) OVER (PARTITION BY entity) * 99 // 100 AS needed FROM candidates))
SELECT *, if(check_name = 'row_count', observed >= threshold, observed = 0) AS passed,
    bool_and(passed) OVER (PARTITION BY entity, stage) AS may_publish
FROM checks"""

QUARANTINED_ROWS = f"""
WITH {ORDER_CTES}, {EVENT_CTES}
SELECT 'orders' AS entity, order_id AS record_id, rejection AS reason,
    CASE rejection
        WHEN 'missing_order_id' THEN raw.order_id
        WHEN 'missing_customer_id' THEN raw.customer_id
        ELSE raw.amount END AS raw_value,
    source_file, ingestion_timestamp
FROM clean_orders WHERE rejection IS NOT NULL
UNION ALL
SELECT 'orders', order_id, 'bad_order_date', raw.order_date, source_file, ingestion_timestamp
FROM newest_orders WHERE order_date IS NULL
UNION ALL
SELECT 'events', event_id, rejection, if(event_id IS NULL, raw.event_id, raw.user_id),
    source_file, ingestion_timestamp
FROM clean_events WHERE rejection IS NOT NULL
UNION ALL
SELECT 'events', event_id, 'bad_event_timestamp', raw.event_timestamp,
    source_file, ingestion_timestamp
FROM newest_events WHERE event_timestamp IS NULL"""
