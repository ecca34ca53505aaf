-- Orders per order size: pizzas per order, then orders per pizza count.
WITH per_order AS (SELECT order_id, COUNT(*) AS pizzas FROM customer_orders GROUP BY order_id)
SELECT pizzas, COUNT(*) AS orders FROM per_order GROUP BY pizzas
