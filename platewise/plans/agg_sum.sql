-- Revenue per menu item name.
SELECT m.product_name, CAST(SUM(m.price) AS BIGINT) AS revenue FROM purchases p JOIN menu m ON p.product_id = m.product_id GROUP BY m.product_name
