"""DuckDB reference SQL for the sales queries."""

from orelake.queries.common_sql import build_daily_sales_sql

LATEST_SALES_DAYS = f"""
SELECT (row_number() OVER (ORDER BY sales_date DESC))::INT AS place, *
FROM ({build_daily_sales_sql("stored_orders")}) WHERE sales_date <= DATE '2024-06-30'
QUALIFY place <= 30"""

SALES_CUBE = """
WITH sales AS (
    SELECT strftime(order_date, '%Y-%m') AS sales_month,
        coalesce(nullif(category, ''), 'unknown') AS category,
        coalesce(nullif(lower(trim(customer_segment, ' ')), ''), 'unknown') AS customer_segment,
        customer_id, amount
    FROM stored_orders
    LEFT JOIN product_catalog USING (product_name) LEFT JOIN customer_lookup USING (customer_id)
    WHERE status = 'COMPLETED')
SELECT grouping(sales_month, category, customer_segment)::INT AS summed_over,
    sales_month, category, customer_segment, count(*) AS total_orders,
    sum(amount)::DECIMAL(18, 2) AS total_revenue, count(DISTINCT customer_id) AS unique_customers
FROM sales GROUP BY CUBE (sales_month, category, customer_segment) HAVING count(*) > 0"""

PRODUCT_TREND = """
WITH sold AS (
    SELECT product_name, order_date AS sales_date, sum(amount) AS amount FROM stored_orders
    WHERE status = 'COMPLETED' AND product_name IS NOT NULL
        AND order_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
    GROUP BY ALL),
calendar AS (
    SELECT product_name,
        unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE
            AS sales_date
    FROM (SELECT DISTINCT product_name FROM sold)),
totals AS (
    SELECT product_name, sales_date, coalesce(amount, 0)::DECIMAL(18, 2) AS revenue,
        (sum(revenue) OVER (PARTITION BY product_name ORDER BY sales_date ROWS 6 PRECEDING))
            ::DECIMAL(18, 2) AS revenue_7d,
        (sum(revenue) OVER (PARTITION BY product_name, month(sales_date) ORDER BY sales_date))
            ::DECIMAL(18, 2) AS revenue_month_to_date
    FROM calendar LEFT JOIN sold USING (product_name, sales_date))
SELECT *, revenue_7d::DOUBLE / nullif(
    lag(revenue_7d, 7) OVER (PARTITION BY product_name ORDER BY sales_date), 0)::DOUBLE
    AS week_ratio
FROM totals"""

STATUS_RATES = """
SELECT product_name, count(*) AS total_orders,
    count(*) FILTER (status = 'COMPLETED') AS completed_orders,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_orders,
    count(*) FILTER (status = 'RETURNED') AS returned_orders,
    total_orders - completed_orders - cancelled_orders - returned_orders AS other_orders,
    coalesce(sum(amount) FILTER (status IN ('CANCELLED', 'RETURNED')), 0)::DECIMAL(18, 2)
        AS lost_revenue,
    returned_orders / nullif(completed_orders + returned_orders, 0) AS return_rate
FROM stored_orders GROUP BY product_name"""

MONTHLY_BEST_SELLERS = """
WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS sales_month, category, product_name,
        sum(amount)::DECIMAL(18, 2) AS revenue
    FROM stored_orders JOIN product_catalog USING (product_name)
    WHERE status = 'COMPLETED' AND category IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT sales_month, category,
        (row_number() OVER (w ORDER BY revenue DESC, product_name))::INT AS place, product_name,
        revenue, revenue::DOUBLE / nullif(sum(revenue) OVER w, 0)::DOUBLE AS revenue_share
    FROM monthly WINDOW w AS (PARTITION BY sales_month, category))
SELECT r.*, p.place AS previous_place
FROM ranked r LEFT JOIN ranked p
    ON p.product_name = r.product_name AND p.sales_month + INTERVAL 1 MONTH = r.sales_month
WHERE r.place <= 5"""

BOUGHT_TOGETHER = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS buyers FROM (
        SELECT DISTINCT customer_id, product_name FROM stored_orders
        WHERE status = 'COMPLETED' AND product_name <> '' AND customer_id <> 'CU-00000000'))
SELECT a.product_name,
    (row_number() OVER (PARTITION BY a.product_name ORDER BY count(*) DESC, b.product_name))::INT
        AS place,
    b.product_name AS other_product, count(*) AS shared_customers,
    count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_name <> b.product_name
GROUP BY a.product_name, b.product_name, a.buyers, b.buyers QUALIFY place <= 5"""
