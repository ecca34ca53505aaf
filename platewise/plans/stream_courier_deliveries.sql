-- Delivered and cancelled orders per courier on each order's current status.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
             runner_id DESC NULLS LAST, pickup_time DESC NULLS LAST, distance DESC NULLS LAST,
             duration DESC NULLS LAST, cancellation DESC NULLS LAST) AS rn
    FROM runner_orders) WHERE rn = 1)
SELECT runner_id,
       COUNT(*) FILTER (WHERE cancellation IS NULL OR cancellation IN ('', 'null', 'NaN')) AS delivered_orders,
       COUNT(*) FILTER (WHERE NOT (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN'))) AS cancelled_orders
FROM latest GROUP BY runner_id
