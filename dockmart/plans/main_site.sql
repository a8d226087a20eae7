-- The main site's rows of the given table.
SELECT * FROM $1 WHERE depot = '001' AND activity = '100'
