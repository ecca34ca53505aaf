-- The submitted ratings as stored.
SELECT order_id, rating, rated_at FROM ratings
