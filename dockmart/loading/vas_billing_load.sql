WITH taken AS ${taken_rows:billing_as_of}, winners AS ${billing_winners}
SELECT *
FROM ${merged_rows:depot, activity, prep_year, prep_no, vas_code, activity_date, if(activity_date IS NULL, run, 0)}
