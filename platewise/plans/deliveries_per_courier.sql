-- Delivered courier rows per courier.
SELECT runner_id, COUNT(*) AS successful_orders FROM runner_orders WHERE (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN')) GROUP BY runner_id
