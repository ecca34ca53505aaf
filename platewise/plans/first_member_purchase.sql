-- Member purchases on the guest's earliest day among pairs with order_date > join_date.
WITH pairs AS (
  SELECT p.customer_id, s.join_date, p.order_date, p.product_id, m.product_name
  FROM purchases p
  JOIN members s ON p.customer_id = s.customer_id
  JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date > s.join_date)
SELECT customer_id, join_date, order_date, product_id, product_name FROM pairs
QUALIFY order_date = MIN(order_date) OVER (PARTITION BY customer_id)
