-- The timestamp in the columns whose names start with the argument, or null.
CASE WHEN $1hms BETWEEN 0 AND 235959 AND $1hms // 100 % 100 < 60 AND $1hms % 100 < 60
     THEN ${split_date:$1} + to_seconds($1hms // 10000 * 3600 + $1hms // 100 % 100 * 60 + $1hms % 100) END
