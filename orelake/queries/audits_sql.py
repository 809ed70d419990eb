"""DuckDB reference SQL for the data-quality queries."""

from orelake.queries.common_sql import (
    EVENT_CTES,
    ORDER_CTES,
    ORDER_VALUES,
    is_number,
    parse_date,
)
from orelake.queries.ingestion_sql import CSV_LINES, REGISTERED_SEPARATORS
from orelake.schemas import EVENT_FIELDS, ORDER_FIELDS

_UNION = "\nUNION ALL\n"

VALID_ROWS_PER_LOAD = f"""
WITH {ORDER_CTES}, {EVENT_CTES},
judged AS (
    SELECT 'orders' AS entity, ingestion_timestamp,
        rejection IS NULL AND order_date IS NOT NULL AS is_valid FROM clean_orders
    UNION ALL
    SELECT 'events', ingestion_timestamp, rejection IS NULL AND event_timestamp IS NOT NULL
    FROM clean_events)
SELECT entity, ingestion_timestamp, count(*) AS expected_rows,
    count(*) FILTER (is_valid) AS actual_rows, expected_rows * 99 // 100 AS min_rows,
    actual_rows >= min_rows AS passed
FROM judged GROUP BY entity, ingestion_timestamp"""

_CRITICAL_NULLS = _UNION.join(
    f"""SELECT 'bronze_{entity}', '{name}', count(*), count(*) - count(raw.{name}),
        count(*) - count({name}), count(*) = count({name}) FROM clean_{entity}"""
    for entity, names in {
        "orders": ("order_id", "customer_id", "order_date"),
        "events": ("event_id", "user_id", "event_timestamp"),
    }.items()
    for name in names
)
NULL_COUNTS = f"""
WITH {ORDER_CTES}, {EVENT_CTES}
SELECT 'events' AS table_name, 'value' AS column_name, count(*) AS total_rows,
    count(*) - count(value) AS raw_null_count,
    count(*) FILTER (value IS NULL OR isnan(value)) AS null_count, null_count = 0 AS passed
FROM events
UNION ALL
{_CRITICAL_NULLS}"""

HEADER_CONFORMANCE = f"""
WITH {REGISTERED_SEPARATORS}, {CSV_LINES},
compared AS (
    SELECT f.file_path, f.folder, coalesce(h.fields, []) AS found,
        list_filter(list_distinct(expected_columns), lambda c: NOT list_contains(found, c))
            AS lacking,
        list_filter(list_distinct(found), lambda c: NOT list_contains(expected_columns, c)) AS extra
    FROM landing_files f
    JOIN source_registry r ON r.folder = f.folder AND r.source_format = 'csv'
    LEFT JOIN csv_lines h ON h.file_path = f.file_path AND h.is_header)
SELECT file_path, folder,
    coalesce(array_to_string(list_sort(lacking), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
    len(lacking) = 0 AS passed
FROM compared"""

KEY_UNIQUENESS = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_columns,
        coalesce(sum(n), 0)::BIGINT AS total_rows, count(*) AS distinct_keys,
        total_rows - distinct_keys AS duplicate_rows, count(*) FILTER (n > 1) AS repeated_keys,
        duplicate_rows = 0 AS passed
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""
    for table, key in {
        "bronze_orders": "order_id",
        "stored_orders": "order_id",
        "bronze_events": "event_id",
        "stored_events": "event_id",
        "lineitem": "l_orderkey,l_linenumber",
    }.items()
)

SERVING_KEY_VIOLATIONS = """
WITH gold_keys AS (
    SELECT 'customer_summary' AS gold_table, customer_id AS group_key, count(*) AS record_count,
        50 AS longest FROM stored_orders GROUP BY customer_id
    UNION ALL
    SELECT 'event_funnel', event_type, count(*), 100 FROM stored_events GROUP BY event_type)
SELECT gold_table, group_key, 'null_key' AS violation, record_count
FROM gold_keys WHERE group_key IS NULL
UNION ALL
SELECT gold_table, group_key, 'too_long', record_count
FROM gold_keys WHERE length(group_key) > longest
UNION ALL
SELECT gold_table, group_key, 'key_clash', record_count FROM gold_keys
QUALIFY count(*) OVER (PARTITION BY gold_table, rtrim(lower(group_key), ' ')) > 1"""

BRONZE_PROFILE = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count,
        count(*) - count({name}) AS null_count,
        count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
        count(DISTINCT {name}) AS distinct_count, min({name}) AS min_value,
        max({name}) AS max_value, max(length({name}))::INT AS max_length
    FROM {table}"""
    for table, names in {
        "bronze_orders": ORDER_FIELDS,
        "bronze_events": EVENT_FIELDS,
    }.items()
    for name in names
)

_UNPIVOTED_ORDERS = _UNION.join(
    f"""SELECT source_file, '{name}' AS column_name, nullif(trim({name}, ' '), '') AS v
    FROM bronze_orders""" for name in ORDER_FIELDS
)
INFERRED_TYPES = f"""
SELECT source_file, column_name, count(v) AS value_count,
    count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]{{1,18}}')) AS integer_count,
    count(*) FILTER ({is_number("v")}) AS number_count, count({parse_date("v")}) AS date_count,
    CASE
        WHEN value_count = 0 THEN 'string'
        WHEN value_count = integer_count THEN 'bigint'
        WHEN value_count = number_count THEN 'double'
        WHEN value_count = date_count THEN 'date'
        ELSE 'string' END AS inferred_type
FROM ({_UNPIVOTED_ORDERS}) GROUP BY source_file, column_name"""

_VARYING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in ORDER_VALUES.split(", ")
)
CONFLICTING_ORDERS = f"""
WITH {ORDER_CTES}
SELECT order_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
    count(DISTINCT ingestion_timestamp) AS load_count,
    count(DISTINCT struct_pack({ORDER_VALUES})) AS version_count,
    concat_ws(',', {_VARYING_COLUMNS}) AS differing_columns
FROM clean_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

RECONCILIATION = f"""
WITH {ORDER_CTES}, {EVENT_CTES},
delivered AS (
    SELECT 'orders' AS entity, source_file, count(*) AS n, count(rejection) AS rejected
    FROM clean_orders GROUP BY source_file
    UNION ALL
    SELECT 'events', source_file, count(*), count(rejection)
    FROM clean_events GROUP BY source_file),
winners AS (
    SELECT 'orders' AS entity, source_file, count(*) AS newest, count(order_date) AS kept,
        sum(amount) FILTER (order_date IS NOT NULL) AS amount
    FROM newest_orders GROUP BY source_file
    UNION ALL
    SELECT 'events', source_file, count(*), count(event_timestamp), NULL
    FROM newest_events GROUP BY source_file)
SELECT entity, source_file, n AS bronze_rows, rejected AS rejected_rows,
    n - rejected - coalesce(newest, 0) AS superseded_rows,
    coalesce(newest - kept, 0) AS quarantined_rows, coalesce(kept, 0) AS kept_rows,
    if(entity = 'orders', coalesce(amount, 0), NULL)::DECIMAL(18, 2) AS kept_amount
FROM delivered LEFT JOIN winners USING (entity, source_file)"""

ARRIVAL_DELAYS = f"""
WITH {ORDER_CTES}, {EVENT_CTES},
deliveries AS (
    SELECT 'orders' AS entity, order_id AS id, ingestion_timestamp, order_date AS own_date
    FROM valid_orders
    UNION ALL
    SELECT 'events', event_id, ingestion_timestamp, event_timestamp::DATE FROM valid_events),
delays AS (
    SELECT entity, (ingestion_timestamp::DATE - own_date)::INT AS delay_days FROM deliveries
    QUALIFY 1 = row_number() OVER (PARTITION BY entity, id ORDER BY ingestion_timestamp, own_date))
SELECT entity, delay_days, count(*) AS record_count,
    sum(count(*)) OVER (PARTITION BY entity ORDER BY delay_days)
        / sum(count(*)) OVER (PARTITION BY entity) AS share_arrived
FROM delays GROUP BY entity, delay_days"""

SOURCE_FRESHNESS = """
WITH files AS (FROM landing_files WHERE landed_at <= TIMESTAMP '2024-08-05 01:00:00')
SELECT folder, count(file_path) AS file_count, count(*) FILTER (body = '') AS empty_files,
    coalesce(sum(strlen(body)), 0)::BIGINT AS total_bytes,
    coalesce(max(strlen(body)), 0) AS largest_file_bytes, max(landed_at) AS last_landed_at,
    CASE WHEN is_enabled IS NULL THEN 'unregistered'
        WHEN NOT is_enabled THEN 'disabled'
        WHEN file_count = 0 THEN 'never_delivered'
        WHEN last_landed_at < TIMESTAMP '2024-08-04 01:00:00' THEN 'overdue'
        ELSE 'fresh' END AS state
FROM files FULL JOIN source_registry USING (folder) GROUP BY folder, is_enabled"""

DUPLICATE_FILES = """
WITH cells AS (
    SELECT 'orders' AS entity, source_file, ingestion_timestamp,
        [order_id, customer_id, order_date, product_name, amount, status] AS fields
    FROM bronze_orders
    UNION ALL
    SELECT 'events', source_file, ingestion_timestamp,
        [event_id, user_id, event_type, page_url, event_timestamp, session_id]
    FROM bronze_events),
deliveries AS (
    SELECT entity, source_file, ingestion_timestamp, list(fields ORDER BY fields) AS content
    FROM cells GROUP BY ALL)
SELECT entity, source_file, ingestion_timestamp, len(content) AS row_count,
    first(source_file) OVER alike AS original_file,
    first(ingestion_timestamp) OVER alike AS original_ingested_at
FROM deliveries
WINDOW alike AS (PARTITION BY entity, content ORDER BY ingestion_timestamp, source_file)
QUALIFY row_number() OVER alike > 1"""

DOUBLE_FIRED_EVENTS = """
SELECT event_type, count(*) AS event_count, count(*) FILTER (copy_no > 1) AS surplus_events,
    max(copy_no) AS most_copies, surplus_events / event_count AS surplus_share
FROM (
    SELECT event_type, row_number() OVER (
        PARTITION BY user_id, event_type, page_url, event_timestamp, session_id) AS copy_no
    FROM stored_events)
GROUP BY event_type"""

QUARANTINE_BACKLOG = f"""
WITH {ORDER_CTES}, {EVENT_CTES},
versions AS (
    SELECT 'orders' AS entity, order_id AS id, ingestion_timestamp AS loaded_at,
        coalesce(rejection, if(order_date IS NULL, 'bad_order_date', NULL)) AS reason
    FROM clean_orders
    UNION ALL
    SELECT 'events', event_id, ingestion_timestamp,
        coalesce(rejection, if(event_timestamp IS NULL, 'bad_event_timestamp', NULL))
    FROM clean_events
    UNION ALL SELECT 'orders', order_id, TIMESTAMP '-infinity', NULL FROM stored_orders
    UNION ALL SELECT 'events', event_id, TIMESTAMP '-infinity', NULL FROM stored_events),
last_unfit AS (
    FROM versions WHERE id IS NOT NULL AND reason IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY entity, id ORDER BY loaded_at DESC, reason DESC)),
last_valid AS (
    SELECT entity, id, max(loaded_at) AS valid_at FROM versions WHERE reason IS NULL GROUP BY ALL)
SELECT entity, reason, count(*) AS record_count,
    count(*) FILTER (valid_at >= loaded_at) AS healed_records,
    count(*) FILTER (valid_at < loaded_at) AS outdated_records,
    count(*) FILTER (valid_at IS NULL) AS missing_records
FROM last_unfit LEFT JOIN last_valid USING (entity, id) GROUP BY entity, reason"""

DRIFT_PER_LOAD = f"""
WITH {ORDER_CTES}, {EVENT_CTES},
cells AS (
    SELECT 'orders' AS entity, ingestion_timestamp, status AS value FROM clean_orders
    UNION ALL SELECT 'events', ingestion_timestamp, event_type FROM clean_events),
shares AS (
    SELECT entity, ingestion_timestamp, value, count(*) AS copies,
        copies / sum(copies) OVER (PARTITION BY entity, ingestion_timestamp)
            - sum(copies) OVER (PARTITION BY entity, value) / sum(copies) OVER (PARTITION BY entity)
            AS excess
    FROM cells GROUP BY entity, ingestion_timestamp, value)
SELECT entity, ingestion_timestamp, sum(copies)::BIGINT AS row_count,
    sum(greatest(excess, 0)) AS drift,
    first(value ORDER BY excess DESC, value DESC NULLS LAST) AS risen_value
FROM shares GROUP BY entity, ingestion_timestamp"""
