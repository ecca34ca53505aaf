-- One row per delivered and rated order group.
WITH runs AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         TRY_CAST(NULLIF(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]+)?) *(km)?$', 1), '')
                  AS DECIMAL(20,6)) AS distance,
         TRY_CAST(NULLIF(regexp_extract(trim(duration), '^([0-9]+) *(mins|minutes|minute)?$', 1), '')
                  AS INTEGER) AS duration,
         CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation,
         updated_at
  FROM runner_orders),
t AS (
  SELECT c.customer_id, c.order_id, r.runner_id, k.rating, c.order_time, r.pickup_time, r.duration,
         r.distance
  FROM customer_orders c JOIN runs r ON c.order_id = r.order_id
  JOIN ratings k ON k.order_id = c.order_id
  WHERE r.cancellation IS NULL)
SELECT customer_id, order_id, runner_id, rating, order_time, pickup_time,
       date_diff('minute', order_time, pickup_time) AS time_to_delivery, duration AS delivery_duration,
       CAST(CAST((1200 * SUM(CAST(distance * 1000000 AS HUGEINT)) + duration * COUNT(distance) * 1000000)
                 // NULLIF(2 * duration * COUNT(distance) * 1000000, 0) AS BIGINT) AS DOUBLE) / 10
         AS average_speed,
       COUNT(*) AS total_number_of_pizzas
FROM t GROUP BY customer_id, order_id, runner_id, rating, order_time, pickup_time, duration
ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, runner_id NULLS FIRST, rating NULLS FIRST,
         order_time NULLS FIRST, pickup_time NULLS FIRST, duration NULLS FIRST
