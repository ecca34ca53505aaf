-- First and last order time per customer.
SELECT customer_id, MIN(order_time) AS first_order, MAX(order_time) AS last_order FROM customer_orders GROUP BY customer_id
