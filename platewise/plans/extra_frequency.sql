-- Matching extras pieces per topping.
WITH pieces AS (
  SELECT trim(unnest(string_split(CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END, ','))) AS tid FROM customer_orders),
c AS (
  SELECT t.topping_id, t.topping_name, COUNT(*) AS most_add_extra
  FROM pieces p JOIN pizza_toppings t ON p.tid = CAST(t.topping_id AS VARCHAR)
  GROUP BY t.topping_id, t.topping_name)
SELECT * FROM c
