-- Purchases per calendar month.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS purchases FROM purchases GROUP BY 1
