-- Ordered pizzas per spelling of 'no change' in the extras list, from a
WITH spellings(spelling) AS (VALUES (''), ('null'), ('NaN'))
SELECT s.spelling, COUNT(c.order_id) AS pizzas
FROM spellings s LEFT JOIN customer_orders c ON s.spelling = c.extras GROUP BY s.spelling
