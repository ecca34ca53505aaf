-- Recipe toppings per product in recipe order.
WITH pieces AS (
  SELECT pizza_id, trim(unnest(string_split(toppings, ','))) AS tid,
         generate_subscripts(string_split(toppings, ','), 1) AS pos
  FROM pizza_recipes)
SELECT n.pizza_name, string_agg(t.topping_name, ', ' ORDER BY p.pizza_id, p.pos) AS topping_name
FROM pieces p JOIN pizza_toppings t ON p.tid = CAST(t.topping_id AS VARCHAR)
JOIN pizza_names n ON n.pizza_id = p.pizza_id
GROUP BY n.pizza_name
