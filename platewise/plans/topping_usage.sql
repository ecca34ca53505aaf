-- Portions per topping in delivered pizzas, computed pizza by pizza.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
             runner_id DESC NULLS LAST, pickup_time DESC NULLS LAST, distance DESC NULLS LAST,
             duration DESC NULLS LAST, cancellation DESC NULLS LAST) AS rn
    FROM runner_orders) WHERE rn = 1),
status AS (
  SELECT order_id, runner_id, (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN')) AS delivered FROM latest),
items AS (
  SELECT order_id, customer_id, pizza_id, CASE WHEN exclusions IS NULL OR exclusions = 'null' THEN '' ELSE exclusions END AS exclusions,
         CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END AS extras, order_time
  FROM customer_orders),
num AS (
  SELECT ROW_NUMBER() OVER () AS rid, i.*
  FROM items i JOIN status s ON i.order_id = s.order_id WHERE s.delivered),
rec AS (SELECT pizza_id, trim(unnest(string_split(toppings, ','))) AS tid FROM pizza_recipes),
rc AS (SELECT pizza_id, tid, COUNT(*) AS r FROM rec GROUP BY pizza_id, tid),
ex AS (SELECT rid, tid, COUNT(*) AS e FROM (
         SELECT rid, trim(unnest(string_split(exclusions, ','))) AS tid FROM num) GROUP BY rid, tid),
ad AS (SELECT rid, tid, COUNT(*) AS x FROM (
         SELECT rid, trim(unnest(string_split(extras, ','))) AS tid FROM num) GROUP BY rid, tid),
keys AS (
  SELECT num.rid, rc.tid FROM num JOIN rc ON num.pizza_id = rc.pizza_id
  UNION SELECT rid, tid FROM ex UNION SELECT rid, tid FROM ad),
u AS (
  SELECT k.tid, GREATEST(COALESCE(rc.r, 0) - COALESCE(ex.e, 0), 0) + COALESCE(ad.x, 0) AS used
  FROM keys k JOIN num ON num.rid = k.rid
  LEFT JOIN rc ON rc.pizza_id = num.pizza_id AND rc.tid = k.tid
  LEFT JOIN ex ON ex.rid = k.rid AND ex.tid = k.tid
  LEFT JOIN ad ON ad.rid = k.rid AND ad.tid = k.tid)
SELECT t.topping_id, t.topping_name, CAST(SUM(used) AS BIGINT) AS times_used
FROM u JOIN pizza_toppings t ON u.tid = CAST(t.topping_id AS VARCHAR)
GROUP BY t.topping_id, t.topping_name HAVING SUM(used) > 0
