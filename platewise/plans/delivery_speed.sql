-- Speed text per delivery with pizzas carried.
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
g AS (
  SELECT r.runner_id, r.order_id, r.distance, r.duration, COUNT(*) AS count_pizza
  FROM customer_orders c JOIN runs r ON c.order_id = r.order_id
  WHERE r.cancellation IS NULL
  GROUP BY r.runner_id, r.order_id, r.distance, r.duration),
s AS (
  SELECT *, CAST((1200 * CAST(distance * 1000000 AS HUGEINT) + duration * 1000000) // NULLIF(2 * duration * 1000000, 0) AS BIGINT) AS t
  FROM g)
SELECT runner_id, order_id, CAST(distance AS DOUBLE) AS distance, duration, count_pizza,
       COALESCE(CASE WHEN t % 10 = 0 THEN CAST(t // 10 AS VARCHAR)
                     ELSE CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR) END, '')
         || ' km/h' AS avg_runner_speed_for_each_delivery
FROM s ORDER BY runner_id NULLS FIRST, order_id NULLS FIRST, distance NULLS FIRST, duration NULLS FIRST
