-- Delivered and cancelled courier rows per courier, as columns.
SELECT runner_id, CAST(SUM(CASE WHEN (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN')) THEN 1 ELSE 0 END) AS BIGINT) AS delivered,
       CAST(SUM(CASE WHEN (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN')) THEN 0 ELSE 1 END) AS BIGINT) AS cancelled
FROM runner_orders GROUP BY runner_id
