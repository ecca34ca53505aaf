-- Per customer: orders, and revenue, courier pay, profit and rating of the delivered ones.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
             runner_id DESC NULLS LAST, pickup_time DESC NULLS LAST, distance DESC NULLS LAST,
             duration DESC NULLS LAST, cancellation DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM runner_orders)) WHERE rn = 1),
runs AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         TRY_CAST(NULLIF(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]+)?) *(km)?$', 1), '')
                  AS DECIMAL(20,6)) AS distance,
         TRY_CAST(NULLIF(regexp_extract(trim(duration), '^([0-9]+) *(mins|minutes|minute)?$', 1), '')
                  AS INTEGER) AS duration,
         CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation,
         updated_at
  FROM latest),
rated AS (
  SELECT order_id, rating FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM ratings WHERE rating BETWEEN 1 AND 5) WHERE rn = 1),
fees AS (
  SELECT order_id, SUM(CASE WHEN topping_id = 4 THEN 2 ELSE 1 END) AS fee
  FROM (SELECT order_id, trim(unnest(string_split(extras, ','))) AS id FROM customer_orders)
  JOIN pizza_toppings ON id = CAST(topping_id AS VARCHAR) GROUP BY 1),
price AS (
  SELECT order_id, MIN(customer_id) AS customer_id, COUNT(*) AS pizzas,
         SUM(CASE WHEN n.pizza_id IS NULL THEN 0 WHEN n.pizza_id = 1 THEN 12 ELSE 10 END) AS price
  FROM customer_orders c LEFT JOIN pizza_names n ON n.pizza_id = c.pizza_id GROUP BY 1),
o AS (SELECT price.*, price + COALESCE(fee, 0) AS money FROM price LEFT JOIN fees USING (order_id)),
v AS (
  SELECT o.customer_id, COUNT(*) AS orders, COUNT(r.order_id) AS delivered_orders,
         CAST(COALESCE(SUM(pizzas) FILTER (r.order_id IS NOT NULL), 0) AS BIGINT) AS pizzas,
         CAST(COALESCE(SUM(money) FILTER (r.order_id IS NOT NULL), 0) AS BIGINT) AS revenue,
         CAST(COALESCE(SUM(distance), 0) AS DOUBLE) * 0.3 AS courier_pay,
         AVG(rating) FILTER (r.order_id IS NOT NULL) AS avg_rating
  FROM o LEFT JOIN (SELECT * FROM runs WHERE cancellation IS NULL) r USING (order_id) LEFT JOIN rated USING (order_id) GROUP BY 1)
SELECT customer_id, orders, delivered_orders, pizzas, revenue, courier_pay, revenue - courier_pay AS profit, avg_rating FROM v
