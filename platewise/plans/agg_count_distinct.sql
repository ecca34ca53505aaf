-- Distinct guests per product.
SELECT product_id, COUNT(DISTINCT customer_id) AS guests FROM purchases GROUP BY product_id
