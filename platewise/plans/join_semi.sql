-- Ordered pizzas of orders that received at least one rating.
SELECT * FROM customer_orders WHERE order_id IN (SELECT order_id FROM ratings)
