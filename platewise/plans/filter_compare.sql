-- Purchases made before 2023-03-01.
SELECT * FROM purchases WHERE order_date < DATE '2023-03-01'
