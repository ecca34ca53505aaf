-- Per pizza and topping: pizzas ordered, and those without or with more of it.  Looks at every pizza.
WITH pieces AS (
  SELECT pizza_id, list_transform(string_split(exclusions, ','), lambda x: trim(x)) AS minus,
         list_transform(string_split(extras, ','), lambda x: trim(x)) AS plus
  FROM customer_orders),
recipe AS (SELECT pizza_id, list_transform(string_split(toppings, ','), lambda x: trim(x)) AS has FROM pizza_recipes),
grid AS (
  SELECT n.pizza_id, n.pizza_name, t.topping_id, t.topping_name,
         COALESCE(list_contains(r.has, CAST(t.topping_id AS VARCHAR)), false) AS in_recipe
  FROM pizza_names n CROSS JOIN pizza_toppings t LEFT JOIN recipe r ON r.pizza_id = n.pizza_id)
SELECT g.pizza_id, pizza_name, topping_id, topping_name, in_recipe, COUNT(p.pizza_id) AS pizzas,
       COUNT(*) FILTER (WHERE list_contains(minus, CAST(topping_id AS VARCHAR))) AS removed,
       COUNT(*) FILTER (WHERE list_contains(plus, CAST(topping_id AS VARCHAR))) AS added
FROM grid g LEFT JOIN pieces p ON p.pizza_id = g.pizza_id
GROUP BY ALL HAVING in_recipe OR removed > 0 OR added > 0
