-- Truncated mean minutes to pickup per courier.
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
  SELECT DISTINCT r.runner_id, c.order_time, r.pickup_time
  FROM customer_orders c JOIN runs r ON c.order_id = r.order_id
  WHERE r.cancellation IS NULL)
SELECT runner_id, CAST(SUM(date_diff('minute', order_time, pickup_time)) // NULLIF(COUNT(date_diff('minute', order_time, pickup_time)), 0) AS BIGINT) AS time_pickup_the_order
FROM t GROUP BY runner_id
