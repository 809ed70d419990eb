"""DuckDB reference SQL for the layout queries whose results are independent of file layout."""

ORDERS_OF_ONE_WEEK = """
SELECT order_id, customer_id, order_date, product_name, amount, status FROM stored_orders
WHERE order_date BETWEEN DATE '2024-02-26' AND DATE '2024-03-03'"""
