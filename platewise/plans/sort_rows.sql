-- The menu from the most expensive item down, then by id.
SELECT * FROM menu ORDER BY price DESC, product_id
