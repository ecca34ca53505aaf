-- Declare the typed couriers table and read it back.
SELECT * FROM runners
