-- The rows that each run of a replay takes. The argument names the statement of the fact as of a time.
WITH seen AS (
    SELECT *, 1 AS run FROM ${$1:2025-08-07 12:00:00}
    UNION ALL SELECT *, 2 FROM ${$1:2025-08-21 12:00:00}
    UNION ALL SELECT *, 3 FROM ${$1:infinity}
)
SELECT *
FROM seen
WHERE updated_ts >= (
    SELECT greatest(max(earlier.updated_ts), TIMESTAMP '1900-01-01') FROM seen earlier WHERE earlier.run < seen.run
) - INTERVAL 4 HOUR
