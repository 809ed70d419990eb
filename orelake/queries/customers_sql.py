"""DuckDB reference SQL for the customer queries."""

TOP_CUSTOMERS = """
SELECT (row_number() OVER (ORDER BY sum(amount) DESC, customer_id))::INT AS place, customer_id,
    sum(amount)::DECIMAL(18, 2) AS lifetime_value, count(*) AS total_orders,
    max(order_date) AS last_order_date
FROM stored_orders GROUP BY customer_id QUALIFY place <= 100"""

RFM_SCORES = """
WITH measures AS (
    SELECT customer_id, (DATE '2024-06-30' - max(order_date))::INT AS recency_days,
        count(*) AS order_count, sum(amount)::DECIMAL(18, 2) AS spend
    FROM stored_orders WHERE status = 'COMPLETED' AND order_date <= DATE '2024-06-30'
    GROUP BY customer_id)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM measures"""

COHORT_RETENTION = """
WITH sales AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
        AS cohort_month
    FROM stored_orders WHERE status = 'COMPLETED'),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY 1),
activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
        count(DISTINCT customer_id) AS active_customers, sum(amount)::DECIMAL(18, 2) AS revenue
    FROM sales GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, active_customers,
    active_customers / cohort_size AS retention, revenue,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(18, 2)
        AS cumulative_revenue
FROM activity JOIN cohorts USING (cohort_month)"""

REVENUE_CONCENTRATION = """
WITH ranked AS (
    SELECT customer_id, row_number() OVER w AS place, sum(amount)::DECIMAL(18, 2) AS lifetime_value,
        sum(sum(amount)) OVER w AS so_far, sum(sum(amount)) OVER () AS total
    FROM stored_orders GROUP BY customer_id WINDOW w AS (ORDER BY sum(amount) DESC, customer_id))
SELECT customer_id, place, lifetime_value, so_far::DECIMAL(18, 2) AS cumulative_value,
    so_far::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
    CASE
        WHEN so_far - lifetime_value < 0.80 * total THEN 'A'
        WHEN so_far - lifetime_value < 0.95 * total THEN 'B'
        ELSE 'C' END AS value_class
FROM ranked"""

ACTIVITY_PROFILE = """
WITH gaps AS (
    SELECT customer_id,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM stored_orders))
SELECT customer_id,
    (SELECT count(*) FROM stored_orders o WHERE o.customer_id = c.customer_id) AS total_orders,
    (SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2) FROM stored_orders o
        WHERE o.customer_id = c.customer_id) AS lifetime_value,
    (SELECT product_name FROM stored_orders o
        WHERE o.customer_id = c.customer_id AND product_name IS NOT NULL
        GROUP BY product_name ORDER BY count(*) DESC, product_name LIMIT 1) AS top_product,
    (SELECT median(gap)::DOUBLE FROM gaps g WHERE g.customer_id = c.customer_id) AS median_gap_days,
    (SELECT count(*) FROM stored_events e WHERE e.user_id = c.user_id) AS event_count,
    (SELECT count(DISTINCT nullif(trim(session_id, ' '), '')) FROM stored_events e
        WHERE e.user_id = c.user_id) AS session_count,
    (SELECT max(event_timestamp) FROM stored_events e WHERE e.user_id = c.user_id) AS last_seen_at
FROM customer_lookup c"""
