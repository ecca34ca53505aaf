-- Pairs of pizzas that orders share, and their lift.
WITH b AS (SELECT DISTINCT order_id, pizza_id, pizza_name FROM customer_orders JOIN pizza_names USING (pizza_id)),
single AS (SELECT pizza_id, COUNT(*) AS n FROM b GROUP BY 1)
SELECT x.pizza_id AS product_a, y.pizza_id AS product_b, x.pizza_name AS name_a, y.pizza_name AS name_b,
       COUNT(*) AS orders_together,
       CAST(COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM b) AS DOUBLE) / (ANY_VALUE(p.n) * ANY_VALUE(q.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.pizza_id < y.pizza_id
JOIN single p ON p.pizza_id = x.pizza_id JOIN single q ON q.pizza_id = y.pizza_id
GROUP BY 1, 2, 3, 4
