-- The best of the including statement's taken rows for each run and merge key.
SELECT DISTINCT ON (run, depot, activity, prep_year, prep_no, vas_code, activity_date) *
FROM taken
ORDER BY updated_ts DESC, brand NULLS LAST, owner, grade
