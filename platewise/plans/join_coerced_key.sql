-- Recipe pieces (text) matched to toppings on the id's decimal text.
WITH pieces AS (SELECT pizza_id, trim(unnest(string_split(toppings, ','))) AS piece FROM pizza_recipes)
SELECT p.pizza_id, p.piece, t.topping_id, t.topping_name
FROM pieces p JOIN pizza_toppings t ON p.piece = CAST(t.topping_id AS VARCHAR)
