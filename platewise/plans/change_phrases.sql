-- Distinct change phrases per numbered pizza.
WITH items AS (
  SELECT order_id, customer_id, pizza_id, CASE WHEN exclusions IS NULL OR exclusions = 'null' THEN '' ELSE exclusions END AS exclusions,
         CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END AS extras, order_time
  FROM customer_orders),
num AS (
  SELECT ROW_NUMBER() OVER (ORDER BY order_id NULLS FIRST, pizza_id NULLS FIRST,
           exclusions NULLS FIRST, extras NULLS FIRST, customer_id NULLS FIRST,
           order_time NULLS FIRST) AS record_id, *
  FROM items),
pieces AS (
  SELECT record_id, 'Exclusion' AS kind, trim(unnest(string_split(exclusions, ','))) AS tid,
         generate_subscripts(string_split(exclusions, ','), 1) AS pos FROM num
  UNION ALL
  SELECT record_id, 'Extra', trim(unnest(string_split(extras, ','))),
         generate_subscripts(string_split(extras, ','), 1) FROM num),
named AS (
  SELECT record_id, kind, string_agg(t.topping_name, ', ' ORDER BY pos) AS names
  FROM pieces p JOIN pizza_toppings t ON p.tid = CAST(t.topping_id AS VARCHAR)
  GROUP BY record_id, kind)
SELECT DISTINCT record_id, kind || ' ' || names AS record_options FROM named
