-- Pizzas of products 1 and 2 per customer.
SELECT customer_id,
       CAST(SUM(CASE WHEN pizza_id = 1 THEN 1 ELSE 0 END) AS BIGINT) AS Carnivora,
       CAST(SUM(CASE WHEN pizza_id = 2 THEN 1 ELSE 0 END) AS BIGINT) AS Greenfield
FROM customer_orders GROUP BY customer_id
