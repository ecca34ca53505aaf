-- Each guest's most bought item names, ties kept.
WITH c AS (
  SELECT p.customer_id, m.product_name, COUNT(*) AS count_purchase
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id, m.product_name)
SELECT customer_id, product_name, count_purchase FROM c
QUALIFY count_purchase = MAX(count_purchase) OVER (PARTITION BY customer_id)
