-- Monthly pay per courier at 0.3 per km, on each order's current record.
WITH latest AS (
  SELECT * FROM runner_orders
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
    runner_id DESC NULLS LAST, pickup_time DESC NULLS LAST, distance DESC NULLS LAST,
    duration DESC NULLS LAST, cancellation DESC NULLS LAST) = 1),
runs AS (
  SELECT runner_id,
         CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         TRY_CAST(NULLIF(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]+)?) *(km)?$', 1), '')
                  AS DECIMAL(38,18)) AS km,
         cancellation IS NULL OR cancellation IN ('', 'null', 'NaN') AS delivered
  FROM latest)
SELECT runner_id, CAST(date_trunc('month', pickup_time) AS DATE) AS month_start,
       COUNT(*) FILTER (delivered) AS deliveries, CAST(COALESCE(SUM(km), 0) AS DOUBLE) AS km,
       CAST(COALESCE(SUM(km), 0) AS DOUBLE) * 0.3 AS pay,
       COUNT(*) FILTER (delivered AND km IS NULL) AS unknown_distance
FROM runs WHERE delivered OR km IS NOT NULL
GROUP BY 1, 2
