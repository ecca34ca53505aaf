-- Ordered pizzas of product 1 with an extras list, or of product 2.
SELECT * FROM customer_orders WHERE (pizza_id = 1 AND extras NOT IN ('', 'null', 'NaN')) OR pizza_id = 2
