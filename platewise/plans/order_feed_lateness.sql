-- Ordered-pizza rows per order day by arrival delay band.
WITH d AS (SELECT CAST(order_time AS DATE) AS order_date,
                  epoch_us(received_at) / 1000000.0 - epoch_us(order_time) / 1000000.0 AS delay
           FROM customer_orders WHERE order_time IS NOT NULL)
SELECT order_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE delay <= 30) AS within_30s,
       COUNT(*) FILTER (WHERE delay > 30 AND delay <= 3600) AS within_3600s,
       COUNT(*) FILTER (WHERE delay > 3600 AND delay <= 259200) AS within_259200s,
       COUNT(*) FILTER (WHERE delay > 259200) AS later
FROM d GROUP BY order_date
