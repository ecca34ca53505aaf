-- Rows of each loaded loyalty table.
SELECT 'purchases' AS table_name, COUNT(*) AS row_count FROM (SELECT * FROM purchases) AS q0
UNION ALL
SELECT 'menu' AS table_name, COUNT(*) AS row_count FROM (SELECT * FROM menu) AS q1
UNION ALL
SELECT 'members' AS table_name, COUNT(*) AS row_count FROM (SELECT * FROM members) AS q2
