-- Menu prices with points, bonus points and a 10 percent discount.
SELECT product_id, price, price * 10 AS points, price * 10 * 2 AS bonus_points, CAST(price - price / 10 AS DOUBLE) AS discounted FROM menu
