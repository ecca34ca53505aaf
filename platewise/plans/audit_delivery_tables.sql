-- Rows failing each check, per check and order.
WITH c AS (
  SELECT *, EXISTS (
    SELECT 1 FROM (SELECT trim(unnest(string_split(
      CASE WHEN exclusions IS NULL OR exclusions = 'null' THEN '' ELSE exclusions END || ',' ||
      CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END, ','))) AS p)
    WHERE p NOT IN ('', 'NaN') AND p NOT IN (SELECT CAST(topping_id AS VARCHAR) FROM pizza_toppings)) AS bad_topping
  FROM customer_orders),
r AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS picked_up,
         pickup_time NOT IN ('', 'null') AS has_pickup,
         distance NOT IN ('', 'null') AND NOT regexp_full_match(trim(distance), '[0-9]+(\.[0-9]+)? *(km)?') AS bad_distance,
         duration NOT IN ('', 'null') AND NOT regexp_full_match(trim(duration), '[0-9]+ *(mins|minutes|minute)?') AS bad_duration
  FROM runner_orders),
placed AS (SELECT order_id, MIN(order_time) AS t FROM customer_orders GROUP BY 1),
failed AS (
  SELECT 'unknown_product' AS check_name, order_id FROM c
  WHERE pizza_id IS NOT NULL AND pizza_id NOT IN (SELECT pizza_id FROM pizza_names)
  UNION ALL SELECT 'unknown_topping', order_id FROM c WHERE bad_topping
  UNION ALL SELECT 'no_courier', order_id FROM c WHERE order_id NOT IN (SELECT order_id FROM runner_orders)
  UNION ALL SELECT 'unknown_order', order_id FROM r WHERE order_id NOT IN (SELECT order_id FROM customer_orders)
  UNION ALL SELECT 'unknown_courier', order_id FROM r
  WHERE runner_id IS NOT NULL AND runner_id NOT IN (SELECT runner_id FROM runners)
  UNION ALL SELECT 'unreadable_text', order_id FROM r
  WHERE (has_pickup AND picked_up IS NULL) OR bad_distance OR bad_duration
  UNION ALL SELECT 'early_pickup', r.order_id FROM r JOIN placed USING (order_id) WHERE picked_up < t)
SELECT check_name, order_id, COUNT(*) AS failed_rows FROM failed GROUP BY 1, 2
