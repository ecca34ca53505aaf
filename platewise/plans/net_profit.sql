-- Revenue, courier pay at 0.3 per km, and what is left.
WITH base AS (
  SELECT SUM(CASE WHEN c.pizza_id = 1 THEN 12 ELSE 10 END) AS m
  FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
  JOIN runner_orders r ON r.order_id = c.order_id
  WHERE r.cancellation IS NULL OR r.cancellation IN ('', 'null', 'NaN')),
runs AS (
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
d AS (SELECT SUM(distance) AS s FROM runs)
SELECT CAST(base.m AS BIGINT) AS revenue, CAST(ROUND(d.s * 0.3, 1) AS DOUBLE) AS runner_paid,
       CAST(base.m - d.s * 0.3 AS DOUBLE) AS money_left
FROM base, d
