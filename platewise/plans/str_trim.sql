-- Distance text without outer blanks.
SELECT order_id, distance, trim(distance) AS trimmed FROM runner_orders
