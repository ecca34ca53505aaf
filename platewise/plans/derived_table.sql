-- The most pizzas in one order, from a per-order subquery.
SELECT MAX(pizzas) AS max_pizzas FROM (SELECT order_id, COUNT(*) AS pizzas FROM customer_orders GROUP BY order_id) t
