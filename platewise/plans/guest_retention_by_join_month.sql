-- Members per join month and those buying again within 30, 60 and 90 days of their first join date.
WITH j AS (SELECT customer_id, MIN(join_date) AS join_date FROM members
           WHERE join_date IS NOT NULL GROUP BY customer_id),
r AS (SELECT j.customer_id, MIN(p.order_date - j.join_date) AS gap
      FROM j JOIN purchases p ON p.customer_id = j.customer_id AND p.order_date > j.join_date
      GROUP BY j.customer_id)
SELECT CAST(date_trunc('month', j.join_date) AS DATE) AS join_month, COUNT(*) AS members,
       COUNT(*) FILTER (WHERE r.gap <= 30) AS returned_30,
       COUNT(*) FILTER (WHERE r.gap <= 60) AS returned_60,
       COUNT(*) FILTER (WHERE r.gap <= 90) AS returned_90
FROM j LEFT JOIN r ON j.customer_id = r.customer_id
GROUP BY 1
