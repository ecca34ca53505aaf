-- Every purchases row, as stored, with its declared types.
SELECT * FROM purchases
