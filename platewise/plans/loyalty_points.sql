-- 10 points per currency unit, 20 for product 1.
SELECT p.customer_id,
       CAST(SUM(m.price * CASE WHEN p.product_id = 1 THEN 20 ELSE 10 END) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
