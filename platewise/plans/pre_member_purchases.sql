-- Every purchase each member made strictly before joining, one row per pair.
SELECT p.customer_id, s.join_date, p.order_date, p.product_id, m.product_name
FROM purchases p
JOIN members s ON p.customer_id = s.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date < s.join_date
