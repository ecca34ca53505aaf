-- The ``k`` guests who spent most (ties to the lower guest id).
SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_amt
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id ORDER BY total_amt DESC, customer_id LIMIT 3
