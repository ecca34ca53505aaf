-- Base revenue plus fees of all added toppings.
WITH base AS (
  SELECT SUM(CASE WHEN c.pizza_id = 1 THEN 12 ELSE 10 END) AS m
  FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
  JOIN runner_orders r ON r.order_id = c.order_id
  WHERE r.cancellation IS NULL OR r.cancellation IN ('', 'null', 'NaN')),
fees AS (
  SELECT SUM(CASE WHEN t.topping_id = 4 THEN 2 ELSE 1 END) AS f
  FROM (SELECT trim(unnest(string_split(CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END, ','))) AS tid FROM customer_orders) p
  JOIN pizza_toppings t ON p.tid = CAST(t.topping_id AS VARCHAR))
SELECT CAST(base.m + fees.f AS BIGINT) AS updated_money FROM base, fees
