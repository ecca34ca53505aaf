-- Pizzas per hour of day.
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, COUNT(*) AS pizza_volume
FROM customer_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
