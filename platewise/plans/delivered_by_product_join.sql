-- Pairs of pizzas and delivered rows, per product.
SELECT n.pizza_name, COUNT(*) AS deliver_count
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
JOIN (SELECT order_id FROM runner_orders WHERE (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN'))) r ON r.order_id = c.order_id
GROUP BY n.pizza_name
