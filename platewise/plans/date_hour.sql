-- Hour of day of every ordered pizza.
SELECT order_id, CAST(hour(order_time) AS INTEGER) AS hour FROM customer_orders
