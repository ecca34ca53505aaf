-- Distinct purchase days per guest.
SELECT customer_id, COUNT(DISTINCT order_date) AS count_vst
FROM purchases GROUP BY customer_id
