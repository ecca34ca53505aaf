-- Item names each guest bought on their first purchase day.
WITH d AS (
  SELECT DISTINCT p.customer_id, p.order_date, m.product_name
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date IS NOT NULL)
SELECT customer_id, order_date, product_name FROM d
QUALIFY order_date = MIN(order_date) OVER (PARTITION BY customer_id)
