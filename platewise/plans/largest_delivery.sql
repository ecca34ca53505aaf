-- Most pizzas paired with delivered rows in one order.
SELECT MAX(cnt) AS max_count FROM (
  SELECT c.order_id, COUNT(c.pizza_id) AS cnt
  FROM customer_orders c JOIN (SELECT order_id FROM runner_orders WHERE (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN'))) r ON r.order_id = c.order_id
  GROUP BY c.order_id)
