-- Couriers per seven-day period from 2022-01-01.
SELECT CAST(floor((registration_date - DATE '2022-01-01') / 7) + 1 AS INTEGER) AS week_period,
       COUNT(*) AS runner_count
FROM runners GROUP BY 1
