-- Per business and month: sales, customers, new customers, and the sales of a year before.
WITH latest AS (
  SELECT order_id, cancellation FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
             runner_id DESC NULLS LAST, pickup_time DESC NULLS LAST, distance DESC NULLS LAST,
             duration DESC NULLS LAST, cancellation DESC NULLS LAST) AS rn
    FROM runner_orders) WHERE rn = 1),
sold AS (
  SELECT 'restaurant' AS business, CAST(date_trunc('month', order_date) AS DATE) AS m, upper(trim(customer_id)) AS c,
         COALESCE(price, 0) AS amount
  FROM purchases LEFT JOIN menu USING (product_id) WHERE order_date IS NOT NULL
  UNION ALL
  SELECT 'delivery', CAST(date_trunc('month', order_time) AS DATE), CAST(customer_id AS VARCHAR),
         CASE WHEN l.order_id IS NULL OR n.pizza_id IS NULL THEN 0 WHEN n.pizza_id = 1 THEN 12 ELSE 10 END
  FROM customer_orders o LEFT JOIN pizza_names n ON n.pizza_id = o.pizza_id
  LEFT JOIN latest l ON l.order_id = o.order_id AND (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN'))
  WHERE order_time IS NOT NULL),
news AS (SELECT business, m, COUNT(*) AS n FROM (SELECT business, c, MIN(m) AS m FROM sold WHERE c IS NOT NULL GROUP BY ALL) GROUP BY ALL),
months AS (SELECT business, m, CAST(SUM(amount) AS BIGINT) AS sales, COUNT(DISTINCT c) AS customers FROM sold GROUP BY ALL)
SELECT a.business, a.m AS month_start, a.sales, a.customers, COALESCE(n, 0) AS new_customers, b.sales AS sales_year_before
FROM months a LEFT JOIN news ON news.business = a.business AND news.m = a.m
LEFT JOIN months b ON b.business = a.business AND b.m = a.m - INTERVAL 1 YEAR
