-- Ordered pizzas with their product name and every courier row of the order.
SELECT c.order_id, n.pizza_name, r.runner_id
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
JOIN runner_orders r ON r.order_id = c.order_id
