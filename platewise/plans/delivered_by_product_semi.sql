-- Pizzas of orders with a delivered row, per product.
SELECT n.pizza_name, COUNT(*) AS deliver_count
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
WHERE c.order_id IN (SELECT order_id FROM runner_orders WHERE (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN')))
GROUP BY n.pizza_name
