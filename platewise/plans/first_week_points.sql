-- Members' points to 2023-01-31: double on everything in days 0-6 from joining, else standard.
SELECT p.customer_id,
       CAST(SUM(CASE WHEN p.order_date - s.join_date BETWEEN 0 AND 6 THEN m.price * 20
                     WHEN p.product_id = 1 THEN m.price * 20
                     ELSE m.price * 10 END) AS BIGINT) AS total_point
FROM purchases p
JOIN members s ON p.customer_id = s.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date <= DATE '2023-01-31' AND s.join_date IS NOT NULL
GROUP BY p.customer_id
