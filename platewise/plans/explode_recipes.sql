-- Named recipe entries.
WITH pieces AS (
  SELECT pizza_id, trim(unnest(string_split(toppings, ','))) AS tid FROM pizza_recipes)
SELECT p.pizza_id, p.tid AS topping_id, t.topping_name
FROM pieces p JOIN pizza_toppings t ON p.tid = CAST(t.topping_id AS VARCHAR)
