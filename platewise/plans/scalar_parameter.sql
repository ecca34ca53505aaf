-- Menu items priced above the menu's average price.
SELECT * FROM menu WHERE price > (SELECT AVG(price) FROM menu)
