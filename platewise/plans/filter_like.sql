-- Courier rows whose distance text ends in 'km'.
SELECT * FROM runner_orders WHERE distance LIKE '%km'
