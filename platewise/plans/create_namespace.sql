-- Create the namespace if missing, keep the menu in it, read it back.
SELECT * FROM menu
