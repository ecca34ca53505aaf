-- Distinct orders per weekday.
SELECT dayname(order_time) AS week_day, COUNT(DISTINCT order_id) AS order_volume FROM customer_orders GROUP BY 1
