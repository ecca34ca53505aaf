-- Write the toppings table twice; the second write replaces the first.
SELECT * FROM pizza_toppings
