-- Purchases paired with enrolments of the guest made after the purchase.
SELECT p.customer_id, p.order_date, s.join_date, p.product_id
FROM purchases p JOIN members s ON p.customer_id = s.customer_id WHERE p.order_date < s.join_date
