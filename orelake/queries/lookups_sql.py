"""DuckDB reference SQL for the lookup queries."""

ENRICHED_ORDERS = """
SELECT order_id, o.customer_id, order_date, amount, customer_segment, sales_area, category,
    c.customer_id IS NOT NULL AS customer_known, p.product_name IS NOT NULL AS product_known
FROM stored_orders o
LEFT JOIN customer_lookup c ON c.customer_id = o.customer_id
LEFT JOIN product_catalog p ON p.product_name = o.product_name"""

ORDERS_OF_UNKNOWN_CUSTOMERS = """
SELECT order_id, customer_id, order_date, amount,
    (SELECT min(c.customer_id) FROM customer_lookup c
        WHERE upper(trim(c.customer_id, ' ')) = upper(trim(o.customer_id, ' ')))
        AS likely_customer_id
FROM stored_orders o WHERE customer_id NOT IN (SELECT customer_id FROM customer_lookup)"""

BUSINESS_USER_EVENTS = """
SELECT event_id, user_id, event_type, page_url, event_timestamp, session_id FROM stored_events
WHERE user_id IN (
    SELECT user_id FROM customer_lookup WHERE lower(trim(customer_segment, ' ')) = 'business')"""

RECONCILED_CUSTOMERS = """
SELECT coalesce(o.customer_id, c.customer_id) AS customer_id,
    CASE
        WHEN c.customer_id IS NULL THEN 'orders_only'
        WHEN o.customer_id IS NULL THEN 'lookup_only'
        ELSE 'both' END AS presence,
    count(order_id) AS total_orders, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS lifetime_value,
    min(order_date) AS first_order_date, signup_date,
    coalesce(min(order_date) < signup_date, false) AS ordered_before_signup
FROM stored_orders o FULL JOIN customer_lookup c ON c.customer_id = o.customer_id
GROUP BY o.customer_id, c.customer_id, signup_date"""
