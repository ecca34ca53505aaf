-- Per day: rides, the most on the road at once, and when first.  Counts rides at every pickup and midnight.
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
  FROM latest),
rides AS (
  SELECT pickup_time AS s, pickup_time + duration * INTERVAL 1 MINUTE AS e, CAST(pickup_time AS DATE) AS d
  FROM runs WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration > 0),
moments AS (SELECT d, s AS m FROM rides UNION SELECT d, CAST(d AS TIMESTAMP) FROM rides),
load AS (SELECT moments.d, m, COUNT(r.s) AS n FROM moments LEFT JOIN rides r ON r.s <= m AND r.e > m GROUP BY ALL),
best AS (SELECT d, m, n, ROW_NUMBER() OVER (PARTITION BY d ORDER BY n DESC, m) AS k FROM load)
SELECT d AS ride_date, (SELECT COUNT(*) FROM rides WHERE rides.d = best.d) AS rides, n AS peak_rides, m AS peak_at
FROM best WHERE k = 1
