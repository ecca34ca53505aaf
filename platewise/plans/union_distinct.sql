-- Distinct list pieces that appear as an added or a removed topping.
SELECT piece FROM (
SELECT trim(unnest(string_split(CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END, ','))) AS piece FROM customer_orders
UNION
SELECT trim(unnest(string_split(CASE WHEN exclusions IS NULL OR exclusions = 'null' THEN '' ELSE exclusions END, ','))) FROM customer_orders
) WHERE piece <> ''
