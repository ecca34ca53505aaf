-- Couriers per Sunday-started week number, years merged.
SELECT CAST((dayofyear(registration_date) + dayofweek(date_trunc('year', registration_date)) - 1) // 7 + 1
            AS INTEGER) AS week_period,
       COUNT(*) AS runner_count
FROM runners GROUP BY 1
