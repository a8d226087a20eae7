-- The fact that results from merging the including statement's winners, run by run, on the given key.
SELECT * EXCLUDE (run), min(run) OVER same_key AS first_run, run AS last_run
FROM winners
WINDOW same_key AS (PARTITION BY $1)
QUALIFY run = max(run) OVER same_key
