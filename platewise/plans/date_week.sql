-- Sunday-started week number of each courier's registration.
SELECT runner_id, registration_date,
       CAST((dayofyear(registration_date) + dayofweek(date_trunc('year', registration_date)) - 1) // 7 + 1 AS INTEGER) AS week
FROM runners
