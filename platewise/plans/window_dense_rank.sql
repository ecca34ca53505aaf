-- Each guest's purchase days numbered 1, 2, 3 ... in date order.
SELECT customer_id, order_date, CAST(DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS visit
FROM (SELECT DISTINCT customer_id, order_date FROM purchases WHERE order_date IS NOT NULL)
