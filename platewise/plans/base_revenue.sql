-- Price of delivered pizza pairs: 12 for product 1, 10 for other named products.
WITH base AS (
  SELECT SUM(CASE WHEN c.pizza_id = 1 THEN 12 ELSE 10 END) AS m
  FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
  JOIN runner_orders r ON r.order_id = c.order_id
  WHERE r.cancellation IS NULL OR r.cancellation IN ('', 'null', 'NaN'))
SELECT CAST(m AS BIGINT) AS money_earned FROM base
