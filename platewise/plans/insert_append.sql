-- Start an empty purchases table, append rows before and from mid-2024 in
SELECT * FROM purchases
