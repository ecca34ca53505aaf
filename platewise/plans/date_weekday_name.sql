-- Weekday name of every purchase.
SELECT customer_id, order_date, dayname(order_date) AS weekday FROM purchases
