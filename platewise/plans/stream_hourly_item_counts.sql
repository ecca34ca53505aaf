-- Pizzas per hour of order_time; rows received over 2 hours after the hour ends are late.
SELECT date_trunc('hour', order_time) AS window_start,
       COUNT(*) FILTER (WHERE received_at <= date_trunc('hour', order_time) + INTERVAL 3 HOUR) AS items,
       COUNT(*) FILTER (WHERE received_at > date_trunc('hour', order_time) + INTERVAL 3 HOUR) AS late_items
FROM customer_orders WHERE order_time IS NOT NULL
GROUP BY 1
