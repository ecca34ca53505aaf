-- Truncated delivered percentage per courier.
SELECT runner_id,
       CAST(SUM(CASE WHEN (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN')) THEN 1 ELSE 0 END) * 100 // NULLIF(COUNT(runner_id), 0) AS BIGINT)
         AS percent_sucessful_delivery_order
FROM runner_orders GROUP BY runner_id ORDER BY runner_id NULLS FIRST
