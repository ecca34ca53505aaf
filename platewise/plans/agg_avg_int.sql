-- Truncated integer average delivery minutes per courier.
SELECT runner_id, CAST(SUM(duration) // NULLIF(COUNT(duration), 0) AS BIGINT) AS avg_minutes FROM (SELECT order_id, runner_id, CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time, CAST(TRY_CAST(NULLIF(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]+)?) *(km)?$', 1), '') AS DECIMAL(20,6)) AS DOUBLE) AS distance,
         TRY_CAST(NULLIF(regexp_extract(trim(duration), '^([0-9]+) *(mins|minutes|minute)?$', 1), '') AS INTEGER) AS duration, CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation, updated_at, TRY_CAST(NULLIF(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]+)?) *(km)?$', 1), '') AS DECIMAL(20,6)) AS distance_exact
  FROM runner_orders) GROUP BY runner_id
