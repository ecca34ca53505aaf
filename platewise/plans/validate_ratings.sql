-- Every rating with its acceptance status or rejection reason.
WITH k AS (SELECT DISTINCT order_id FROM customer_orders),
r AS (
  SELECT x.order_id, x.rating, x.rated_at,
         CASE WHEN x.rating IS NULL OR x.rating < 1 OR x.rating > 5 THEN 'bad_rating'
              WHEN k.order_id IS NULL THEN 'unknown_order' END AS reason
  FROM ratings x LEFT JOIN k ON x.order_id = k.order_id)
SELECT order_id, rating, rated_at,
       COALESCE(reason, CASE WHEN ROW_NUMBER() OVER (PARTITION BY order_id, reason
                                                     ORDER BY rated_at DESC, rating DESC) = 1
                             THEN 'accepted' ELSE 'superseded' END) AS status
FROM r
