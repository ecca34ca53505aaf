-- Purchases per guest and product.
SELECT customer_id, product_id, COUNT(*) AS purchases FROM purchases GROUP BY customer_id, product_id
