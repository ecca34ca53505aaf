-- One row per exclusions piece of each numbered pizza.
WITH items AS (
  SELECT order_id, customer_id, pizza_id, CASE WHEN exclusions IS NULL OR exclusions = 'null' THEN '' ELSE exclusions END AS exclusions,
         CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END AS extras, order_time
  FROM customer_orders),
num AS (
  SELECT ROW_NUMBER() OVER (ORDER BY order_id NULLS FIRST, pizza_id NULLS FIRST,
           exclusions NULLS FIRST, extras NULLS FIRST, customer_id NULLS FIRST,
           order_time NULLS FIRST) AS record_id, *
  FROM items)
SELECT record_id, trim(unnest(string_split(exclusions, ','))) AS exclusion_id FROM num
