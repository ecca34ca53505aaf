-- Purchase rows, and rows with a product id, per guest.
SELECT customer_id, COUNT(*) AS rows, COUNT(product_id) AS with_product FROM purchases GROUP BY customer_id
