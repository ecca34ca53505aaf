-- Purchases with columns renamed and a computed year.
SELECT customer_id AS guest, product_id AS item, CAST(year(order_date) AS INTEGER) AS year FROM purchases
