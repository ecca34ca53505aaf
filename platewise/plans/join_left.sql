-- Every purchase with its guest's join dates, NULL for guests never enrolled.
SELECT p.customer_id, p.order_date, s.join_date FROM purchases p LEFT JOIN members s ON p.customer_id = s.customer_id
