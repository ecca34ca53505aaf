-- The menu with every column plus the points one item earns.
SELECT *, price * CASE WHEN product_id = 1 THEN 20 ELSE 10 END AS points FROM menu
