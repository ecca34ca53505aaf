-- Days from joining to each purchase of a member (negative before joining).
SELECT p.customer_id, p.order_date, s.join_date, CAST(p.order_date - s.join_date AS INTEGER) AS days_after_joining
FROM purchases p JOIN members s ON p.customer_id = s.customer_id
