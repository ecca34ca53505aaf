-- One row per guest: spend, points, visit days, first day, earliest join date, membership.
WITH g AS (
  SELECT p.customer_id,
         CAST(COALESCE(SUM(m.price), 0) AS BIGINT) AS total_amt,
         CAST(COALESCE(SUM(m.price * CASE WHEN p.product_id = 1 THEN 20 ELSE 10 END), 0) AS BIGINT)
           AS total_points,
         COUNT(DISTINCT p.order_date) AS count_vst,
         MIN(p.order_date) AS first_order_date
  FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id),
e AS (SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY customer_id)
SELECT g.customer_id, total_amt, total_points, count_vst, first_order_date, e.join_date,
       e.customer_id IS NOT NULL AS is_member
FROM g LEFT JOIN e ON g.customer_id = e.customer_id
