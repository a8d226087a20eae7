-- The best of the including statement's taken rows for each run and merge key.
SELECT DISTINCT ON (run, fact_key) * FROM taken ORDER BY updated_ts DESC, activity
