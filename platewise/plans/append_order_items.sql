-- Items table after loading the whole order feed: every row once, lists cleaned.
SELECT order_id, customer_id, pizza_id,
       CASE WHEN exclusions IS NULL OR exclusions = 'null' THEN '' ELSE exclusions END AS exclusions,
       CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END AS extras,
       order_time, received_at
FROM customer_orders
