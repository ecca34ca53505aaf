-- Each recipe expanded to one row per listed piece with its position.
SELECT pizza_id, CAST(generate_subscripts(string_split(toppings, ','), 1) - 1 AS INTEGER) AS position,
       trim(unnest(string_split(toppings, ','))) AS piece
FROM pizza_recipes
