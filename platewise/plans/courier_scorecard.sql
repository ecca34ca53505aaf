-- Per registered courier: assigned, delivered, success rate, mean rating.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
             runner_id DESC NULLS LAST, pickup_time DESC NULLS LAST, distance DESC NULLS LAST,
             duration DESC NULLS LAST, cancellation DESC NULLS LAST) AS rn
    FROM runner_orders) WHERE rn = 1),
status AS (
  SELECT order_id, runner_id, (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN')) AS delivered FROM latest),
rt AS (
  SELECT order_id, rating FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM ratings WHERE rating BETWEEN 1 AND 5) WHERE rn = 1),
a AS (
  SELECT s.runner_id, COUNT(*) AS assigned, COUNT(*) FILTER (WHERE s.delivered) AS deliv,
         AVG(CASE WHEN s.delivered THEN rt.rating END) AS avg_rating
  FROM status s LEFT JOIN rt ON s.order_id = rt.order_id GROUP BY s.runner_id)
SELECT r.runner_id, r.registration_date, COALESCE(a.assigned, 0) AS assigned_orders,
       COALESCE(a.deliv, 0) AS delivered_orders,
       CAST(COALESCE(a.deliv, 0) * 100 // NULLIF(COALESCE(a.assigned, 0), 0) AS BIGINT) AS success_pct,
       a.avg_rating
FROM runners r LEFT JOIN a ON r.runner_id = a.runner_id
