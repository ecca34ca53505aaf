-- Mean pizzas per order, from per-order counts.
SELECT AVG(pizzas) AS mean_pizzas FROM (SELECT order_id, COUNT(*) AS pizzas FROM customer_orders GROUP BY order_id)
