-- Items and amount each member bought before joining.
SELECT p.customer_id, COUNT(*) AS total_items, CAST(SUM(m.price) AS BIGINT) AS amount_spent
FROM purchases p
JOIN members s ON p.customer_id = s.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date < s.join_date
GROUP BY p.customer_id
