-- Ingredients of each numbered pizza: recipe less removed plus added toppings.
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
  SELECT record_id, 'recipe' AS kind, trim(unnest(string_split(toppings, ','))) AS tid
  FROM num JOIN pizza_recipes USING (pizza_id)
  UNION ALL SELECT record_id, 'removed', trim(unnest(string_split(exclusions, ','))) FROM num
  UNION ALL SELECT record_id, 'added', trim(unnest(string_split(extras, ','))) FROM num),
portions AS (
  SELECT record_id, topping_id, topping_name,
         GREATEST(COUNT(*) FILTER (kind = 'recipe') - COUNT(*) FILTER (kind = 'removed'), 0)
           + COUNT(*) FILTER (kind = 'added') AS n
  FROM pieces JOIN pizza_toppings ON tid = CAST(topping_id AS VARCHAR)
  GROUP BY ALL),
named AS (
  SELECT record_id, string_agg(CASE WHEN n > 1 THEN n || 'x' ELSE '' END || topping_name, ', '
                               ORDER BY topping_name, topping_id) AS ingredients
  FROM portions WHERE n > 0 GROUP BY record_id)
SELECT record_id, order_id, pizza_name, COALESCE(ingredients, '') AS ingredients
FROM num JOIN pizza_names USING (pizza_id) LEFT JOIN named USING (record_id)
