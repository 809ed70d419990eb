"""DuckDB CTEs and SQL builders shared by the reference queries."""

_DATE = r"\d{4}-\d\d-\d\d"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIME_OF_DAY = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_OFFSET = r"[+-]\d\d:[0-5]\d"

ORDER_VALUES = "customer_id, order_date, product_name, amount, status"
EVENT_VALUES = "user_id, event_type, page_url, event_timestamp, session_id"

NEWEST_ORDER_FIRST = """ingestion_timestamp DESC, source_file DESC, order_date DESC NULLS LAST,
    amount DESC, status DESC NULLS LAST, customer_id DESC, product_name DESC NULLS LAST"""
EVENT_TIE_BREAKS = """source_file DESC, event_timestamp DESC NULLS LAST, user_id DESC,
    event_type DESC NULLS LAST, page_url DESC NULLS LAST, session_id DESC NULLS LAST"""


def is_number(expr: str) -> str:
    return f"regexp_full_match({expr}, '{_NUMBER}')"


def parse_date(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{_DATE}') AND {expr} NOT LIKE '0000%'
        THEN try_cast({expr} AS DATE) END"""


def build_order_ctes(bronze_table: str = "bronze_orders", per: str = "order_id") -> str:
    """Build the clean_orders, valid_orders, newest_orders and silver_orders CTEs."""
    return f"""
clean_orders AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'missing_order_id'
        WHEN customer_id IS NULL THEN 'missing_customer_id'
        WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount' END AS rejection
    FROM (
        SELECT nullif(trim(b.order_id, ' '), '') AS order_id,
            nullif(trim(b.customer_id, ' '), '') AS customer_id,
            {parse_date("trim(b.order_date, ' ')")} AS order_date,
            trim(b.product_name, ' ') AS product_name,
            CASE WHEN {is_number("trim(b.amount, ' ')")}
                THEN try_cast(trim(b.amount, ' ') AS DECIMAL(18, 2)) END AS amount,
            upper(trim(b.status, ' ')) AS status,
            b.ingestion_timestamp, b.source_file, b AS raw
        FROM {bronze_table} b)),
valid_orders AS (SELECT * FROM clean_orders WHERE rejection IS NULL AND order_date IS NOT NULL),
newest_orders AS (
    SELECT * FROM clean_orders WHERE rejection IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {per} ORDER BY {NEWEST_ORDER_FIRST}, raw.order_date DESC NULLS LAST)),
silver_orders AS (SELECT * FROM newest_orders WHERE order_date IS NOT NULL)"""


def build_event_ctes(bronze_table: str = "bronze_events", per: str = "event_id") -> str:
    """Build the clean_events, valid_events, newest_events and silver_events CTEs."""
    timestamp_expr = "trim(b.event_timestamp, ' ')"
    offset_cast_prefix = f"try_cast(regexp_extract({timestamp_expr}, '{_OFFSET}$')"
    return f"""
clean_events AS (
    SELECT *, CASE
        WHEN event_id IS NULL THEN 'missing_event_id'
        WHEN user_id IS NULL THEN 'missing_user_id' END AS rejection
    FROM (
        SELECT nullif(trim(b.event_id, ' '), '') AS event_id,
            nullif(trim(b.user_id, ' '), '') AS user_id,
            lower(nullif(trim(b.event_type, ' '), '')) AS event_type,
            replace(b.page_url, ' ', '') AS page_url,
            CASE WHEN regexp_full_match({timestamp_expr}, '{_DATE}{_TIME_OF_DAY}(Z|{_OFFSET})?')
                    AND {timestamp_expr} NOT LIKE '0000%'
                THEN try_cast(regexp_replace({timestamp_expr}, '(Z|{_OFFSET})$', '') AS TIMESTAMP)
                    - to_minutes(coalesce(
                        if({timestamp_expr}[-6] = '-', -1, 1)
                            * ({offset_cast_prefix}[2:3] AS INT) * 60 + {offset_cast_prefix}[5:6] AS INT)), 0))
                END AS event_timestamp,
            b.session_id, b.ingestion_timestamp, b.source_file, b AS raw
        FROM {bronze_table} b)),
valid_events AS (
    SELECT * FROM clean_events WHERE rejection IS NULL AND event_timestamp IS NOT NULL),
newest_events AS (
    SELECT * FROM clean_events WHERE rejection IS NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY {per} ORDER BY
        ingestion_timestamp DESC, {EVENT_TIE_BREAKS}, raw.event_timestamp DESC NULLS LAST)),
silver_events AS (SELECT * FROM newest_events WHERE event_timestamp IS NOT NULL)"""


ORDER_CTES = build_order_ctes()
EVENT_CTES = build_event_ctes()

MERGED_ORDERS = f"""
merged_orders AS (
    SELECT order_id, {ORDER_VALUES},
        if(order_id IN (SELECT order_id FROM stored_orders), 'updated', 'inserted') AS merge_action
    FROM silver_orders
    UNION ALL
    SELECT order_id, {ORDER_VALUES}, 'kept'
    FROM stored_orders ANTI JOIN silver_orders USING (order_id))"""

MERGED_EVENTS = f"""
merged_events AS (
    SELECT event_id, {EVENT_VALUES},
        if(event_id IN (SELECT event_id FROM stored_events), 'updated', 'inserted') AS merge_action
    FROM silver_events
    UNION ALL
    SELECT event_id, user_id, nullif(event_type, ''), page_url, event_timestamp, session_id, 'kept'
    FROM stored_events ANTI JOIN silver_events USING (event_id))"""

# Compute the mean in integer cents because DuckDB averages decimals as doubles.
_MEAN_AMOUNT = """(sign(sum(amount)) * ((abs(200 * sum(amount))::HUGEINT + count(*))
    // (2 * count(*))) * 0.01)::DECIMAL(18, 2)"""


def build_daily_sales_sql(orders_table: str) -> str:
    return f"""
SELECT order_date AS sales_date, count(*)::INT AS total_orders,
    sum(amount)::DECIMAL(18, 2) AS total_revenue, {_MEAN_AMOUNT} AS avg_order_value,
    max(amount) AS max_order_value, count(DISTINCT customer_id)::INT AS unique_customers
FROM {orders_table} WHERE status = 'COMPLETED' GROUP BY order_date"""


def build_customer_summary_sql(orders_table: str) -> str:
    return f"""
SELECT customer_id, count(*)::INT AS total_orders,
    sum(amount)::DECIMAL(18, 2) AS lifetime_value, {_MEAN_AMOUNT} AS avg_order_value,
    max(order_date) AS last_order_date, min(order_date) AS first_order_date
FROM {orders_table} GROUP BY customer_id"""


def build_event_funnel_sql(events_table: str) -> str:
    return f"""
SELECT event_type, count(*) AS event_count, count(DISTINCT user_id)::INT AS unique_users
FROM {events_table} GROUP BY event_type"""


def build_gold_metrics_sql(orders_table: str, events_table: str) -> str:
    return f"""
SELECT 'daily_sales' AS gold_table, sales_date::VARCHAR AS group_key,
    total_orders::BIGINT AS record_count, total_revenue AS money_total,
    unique_customers::BIGINT AS distinct_count
FROM ({build_daily_sales_sql(orders_table)})
UNION ALL
SELECT 'customer_summary', customer_id, total_orders, lifetime_value, NULL
FROM ({build_customer_summary_sql(orders_table)})
UNION ALL
SELECT 'event_funnel', event_type, event_count, NULL, unique_users
FROM ({build_event_funnel_sql(events_table)})"""
