-- Pickup text read as a timestamp (NULL when it is not one).
SELECT order_id, pickup_time, CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS picked_up FROM runner_orders
