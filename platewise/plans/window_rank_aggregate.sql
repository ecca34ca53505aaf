-- Each guest's products ranked by how often they bought them.
SELECT customer_id, product_id, COUNT(*) AS bought,
       CAST(DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC) AS INTEGER) AS rank
FROM purchases WHERE product_id IS NOT NULL GROUP BY customer_id, product_id
