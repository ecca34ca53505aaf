-- Orders with two or more couriers, couriers in time order.
WITH d AS (SELECT DISTINCT * FROM runner_orders WHERE runner_id IS NOT NULL),
s AS (
  SELECT order_id, runner_id, updated_at,
         LAG(runner_id) OVER (PARTITION BY order_id ORDER BY updated_at, runner_id) AS prev
  FROM d)
SELECT order_id,
       list(runner_id ORDER BY updated_at, runner_id) FILTER (WHERE prev IS DISTINCT FROM runner_id) AS couriers,
       COUNT(*) AS assignments
FROM s GROUP BY order_id HAVING COUNT(DISTINCT runner_id) >= 2
