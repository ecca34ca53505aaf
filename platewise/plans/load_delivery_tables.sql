-- Rows of each loaded delivery table.
SELECT 'customer_orders' AS table_name, COUNT(*) AS row_count FROM (SELECT * FROM customer_orders) AS q0
UNION ALL
SELECT 'runner_orders' AS table_name, COUNT(*) AS row_count FROM (SELECT * FROM runner_orders) AS q1
UNION ALL
SELECT 'ratings' AS table_name, COUNT(*) AS row_count FROM (SELECT * FROM ratings) AS q2
UNION ALL
SELECT 'runners' AS table_name, COUNT(*) AS row_count FROM (SELECT * FROM runners) AS q3
UNION ALL
SELECT 'pizza_names' AS table_name, COUNT(*) AS row_count FROM (SELECT * FROM pizza_names) AS q4
UNION ALL
SELECT 'pizza_recipes' AS table_name, COUNT(*) AS row_count FROM (SELECT * FROM pizza_recipes) AS q5
UNION ALL
SELECT 'pizza_toppings' AS table_name, COUNT(*) AS row_count FROM (SELECT * FROM pizza_toppings) AS q6
