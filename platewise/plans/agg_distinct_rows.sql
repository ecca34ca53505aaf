-- Distinct (guest, purchase day) pairs.
SELECT DISTINCT customer_id, order_date FROM purchases
