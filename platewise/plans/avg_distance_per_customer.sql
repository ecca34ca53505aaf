-- Mean delivered distance per customer, weighted by pizzas.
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
p AS (
  SELECT c.customer_id, CAST(r.distance * 1000000 AS HUGEINT) AS d
  FROM customer_orders c JOIN runs r ON c.order_id = r.order_id
  WHERE r.cancellation IS NULL)
SELECT customer_id, CAST(CAST((20 * SUM(d) + COUNT(d) * 1000000) // NULLIF(2 * COUNT(d) * 1000000, 0) AS BIGINT) AS DOUBLE) / 10 AS avg_distance
FROM p GROUP BY customer_id
