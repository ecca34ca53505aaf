-- Distance and duration text read as numbers (NULL when not in km or minutes).
SELECT order_id, CAST(TRY_CAST(NULLIF(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]+)?) *(km)?$', 1), '') AS DECIMAL(20,6)) AS DOUBLE) AS km, TRY_CAST(NULLIF(regexp_extract(trim(duration), '^([0-9]+) *(mins|minutes|minute)?$', 1), '') AS INTEGER) AS minutes FROM runner_orders
