-- Distinct orders.
SELECT COUNT(DISTINCT order_id) AS order_count FROM customer_orders
