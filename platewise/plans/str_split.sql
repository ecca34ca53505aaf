-- Each cleaned extras list as an array of trimmed pieces.
SELECT order_id, CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END AS extras,
       list_transform(string_split(CASE WHEN extras IS NULL OR extras = 'null' THEN '' ELSE extras END, ','), lambda x: trim(x)) AS pieces
FROM customer_orders
