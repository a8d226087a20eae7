-- The best of the including statement's taken rows that fit, for each run and merge key.
SELECT DISTINCT ON (run, fact_key) *
FROM taken
WHERE ${fits_outbound_load}
ORDER BY updated_ts DESC, prep_year, prep_no
