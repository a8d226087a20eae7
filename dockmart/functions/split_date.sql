-- The date in the columns whose names start with the argument, or null.
CASE WHEN $1cc BETWEEN 1 AND 99 AND $1yy BETWEEN 0 AND 99
     THEN try(make_date(100 * $1cc + $1yy, $1mm, $1dd)) END
