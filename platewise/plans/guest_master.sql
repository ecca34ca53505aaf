-- One row per guest, whatever the case and outer blanks of their card id.
WITH stored AS (
  SELECT customer_id, order_date, NULL::DATE AS join_date, 1 AS bought, false AS member FROM purchases
  UNION ALL
  SELECT customer_id, NULL, join_date, 0, true FROM members)
SELECT upper(trim(customer_id)) AS guest_id, COUNT(DISTINCT customer_id) AS stored_ids,
       CAST(SUM(bought) AS BIGINT) AS purchases, MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date, MIN(join_date) AS join_date, bool_or(member) AS is_member
FROM stored GROUP BY 1
