-- Per order, its pizza ids in ascending order joined by ','.
SELECT order_id, string_agg(CAST(pizza_id AS VARCHAR), ',' ORDER BY pizza_id) AS pizza_ids FROM customer_orders WHERE pizza_id IS NOT NULL GROUP BY order_id
