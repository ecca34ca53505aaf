-- Purchases with their menu name and price; unknown products drop out.
SELECT p.customer_id, p.order_date, m.product_name, m.price FROM purchases p JOIN menu m ON p.product_id = m.product_id
