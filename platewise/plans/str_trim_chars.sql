-- Duration text with the characters of ' minutes' stripped from both ends.
SELECT order_id, duration, trim(duration, ' minutes') AS stripped FROM runner_orders
