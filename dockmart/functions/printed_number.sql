-- The printed form of the year and number whose column names start with the argument.
lpad($1_year::VARCHAR, 2, '0') || '/' || lpad($1_no::VARCHAR, 9, '0')
