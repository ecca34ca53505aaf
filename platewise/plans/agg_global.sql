-- Courier rows in total and with a courier id.
SELECT COUNT(*) AS rows, COUNT(runner_id) AS with_courier FROM runner_orders
