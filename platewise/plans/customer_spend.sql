-- Total price of each guest's purchases of menu items.
SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_amt
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
