-- Guests scored from 1 to 5 by last visit, visit days and spend.
WITH g AS (
  SELECT upper(trim(customer_id)) AS guest_id, MAX(order_date) AS last_visit, COUNT(DISTINCT order_date) AS visits,
         CAST(SUM(COALESCE(price, 0)) AS BIGINT) AS spend
  FROM purchases LEFT JOIN menu USING (product_id) WHERE order_date IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_visit) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY visits) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY spend) - 1) // COUNT(*) OVER () AS INTEGER) AS spend_score
FROM g
