-- Couriers with a gap-free sequence number in courier id order.
SELECT ROW_NUMBER() OVER (ORDER BY runner_id) AS seq, runner_id, registration_date FROM runners
