-- Members' points to 2023-01-31: price doubled when at most 7 days after joining.
SELECT p.customer_id,
       CAST(SUM(CASE WHEN p.order_date - s.join_date <= 7 THEN m.price * 2 ELSE m.price END) AS BIGINT)
         AS total_point
FROM purchases p
JOIN members s ON p.customer_id = s.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date <= DATE '2023-01-31' AND s.join_date IS NOT NULL
GROUP BY p.customer_id
