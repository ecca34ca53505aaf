-- Per order day: pizzas, orders, delivered and cancelled orders, revenue.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
             runner_id DESC NULLS LAST, pickup_time DESC NULLS LAST, distance DESC NULLS LAST,
             duration DESC NULLS LAST, cancellation DESC NULLS LAST) AS rn
    FROM runner_orders) WHERE rn = 1),
status AS (
  SELECT order_id, runner_id, (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN')) AS delivered FROM latest),
i AS (
  SELECT c.order_id, CAST(c.order_time AS DATE) AS order_date,
         CASE WHEN n.pizza_id IS NULL THEN 0 WHEN c.pizza_id = 1 THEN 12 ELSE 10 END AS price
  FROM customer_orders c LEFT JOIN pizza_names n ON c.pizza_id = n.pizza_id
  WHERE c.order_time IS NOT NULL)
SELECT order_date, COUNT(*) AS items, COUNT(DISTINCT i.order_id) AS orders,
       COUNT(DISTINCT CASE WHEN s.delivered THEN i.order_id END) AS delivered_orders,
       COUNT(DISTINCT CASE WHEN NOT s.delivered THEN i.order_id END) AS cancelled_orders,
       CAST(COALESCE(SUM(CASE WHEN s.delivered THEN price ELSE 0 END), 0) AS BIGINT) AS revenue
FROM i LEFT JOIN status s ON i.order_id = s.order_id
GROUP BY order_date
