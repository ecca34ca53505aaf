-- Distance and duration text joined by ' / ', skipping missing parts.
SELECT order_id, concat_ws(' / ', distance, duration) AS trip FROM runner_orders
