-- Member purchases flagged Y on or after joining.
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CASE WHEN p.order_date >= s.join_date THEN 'Y' ELSE 'N' END AS member
FROM purchases p
JOIN members s ON p.customer_id = s.customer_id
JOIN menu m ON p.product_id = m.product_id
