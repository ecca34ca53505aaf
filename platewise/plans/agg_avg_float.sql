-- Mean of the valid ratings (1 to 5) of each rated order.
SELECT order_id, AVG(rating) AS mean_rating FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY order_id
