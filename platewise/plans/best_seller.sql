-- The most bought product by id; ties go to the lower id.
SELECT product_name, most_purchase FROM (
  SELECT m.product_id, m.product_name, COUNT(*) AS most_purchase
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY m.product_id, m.product_name)
ORDER BY most_purchase DESC, product_id LIMIT 1
