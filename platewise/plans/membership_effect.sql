-- Visits and spend of members in the 90 days before and after joining.
WITH g AS (SELECT upper(trim(customer_id)) AS guest, MIN(join_date) AS j FROM members GROUP BY 1),
period AS (SELECT MIN(order_date) AS a, MAX(order_date) AS z FROM purchases),
m AS (SELECT guest, j FROM g, period WHERE j - 90 >= a AND j + 89 <= z),
p AS (SELECT upper(trim(customer_id)) AS guest, order_date AS d, COALESCE(price, 0) AS price
      FROM purchases LEFT JOIN menu USING (product_id)),
s AS (SELECT m.guest, m.j, d, price, d < j AS before FROM m LEFT JOIN p ON p.guest = m.guest AND d >= j - 90 AND d < j + 90)
SELECT CAST(date_trunc('month', j) AS DATE) AS join_month, COUNT(DISTINCT guest) AS members,
       COUNT(DISTINCT (guest, d)) FILTER (before) AS visits_before,
       COUNT(DISTINCT (guest, d)) FILTER (NOT before) AS visits_after,
       CAST(COALESCE(SUM(price) FILTER (before), 0) AS BIGINT) AS spend_before,
       CAST(COALESCE(SUM(price) FILTER (NOT before), 0) AS BIGINT) AS spend_after
FROM s GROUP BY 1
