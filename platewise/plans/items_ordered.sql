-- Number of ordered pizzas.
SELECT COUNT(*) AS pizza_count FROM customer_orders
