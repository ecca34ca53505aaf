-- Courier rows whose raw cancellation is SQL NULL.
SELECT * FROM runner_orders WHERE cancellation IS NULL
