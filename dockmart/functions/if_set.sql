-- The given time, unless it is a placeholder.
CASE WHEN CAST($1 AS DATE) <> DATE '0001-01-01' THEN $1 END
