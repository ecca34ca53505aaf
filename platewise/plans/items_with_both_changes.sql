-- Delivered pizza pairs with both kinds of change.
WITH items AS (
  SELECT order_id, customer_id, pizza_id, CASE WHEN exclusions IS NULL OR exclusions = 'null' THEN '' ELSE exclusions END AS exclusions,
         CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END AS extras, order_time
  FROM customer_orders)
SELECT CAST(SUM(CASE WHEN exclusions <> '' AND extras <> '' THEN 1 ELSE 0 END) AS BIGINT) AS change_both
FROM items i JOIN (SELECT order_id FROM runner_orders WHERE (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN'))) r ON r.order_id = i.order_id
