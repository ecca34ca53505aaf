-- Courier rows whose cancellation is one of the 'not cancelled' spellings.
SELECT * FROM runner_orders WHERE cancellation IN ('', 'null', 'NaN')
