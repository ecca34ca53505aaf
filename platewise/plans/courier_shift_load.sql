-- Per courier and pickup day on current status: picked up, delivered, first/last pickup, minutes.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
             runner_id DESC NULLS LAST, pickup_time DESC NULLS LAST, distance DESC NULLS LAST,
             duration DESC NULLS LAST, cancellation DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM runner_orders)) WHERE rn = 1),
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
  FROM latest)
SELECT runner_id, CAST(pickup_time AS DATE) AS pickup_date, COUNT(*) AS picked_up_orders,
       COUNT(*) FILTER (WHERE cancellation IS NULL) AS delivered_orders,
       MIN(pickup_time) AS first_pickup, MAX(pickup_time) AS last_pickup,
       CAST(SUM(CASE WHEN cancellation IS NULL THEN duration END) AS BIGINT) AS delivery_minutes
FROM runs WHERE pickup_time IS NOT NULL
GROUP BY runner_id, CAST(pickup_time AS DATE)
