WITH winners AS (
    SELECT DISTINCT ON (run, depot, activity, prep_year, prep_no, vas_code) *
    FROM ${taken_rows:billing_as_of}
    WHERE (
        greatest(length(depot), length(activity), length(brand), length(owner), length(grade)) > 3
        OR length(order_ref) > 10 OR length(vas_cluster) > 50
        OR length(abs(prep_year)::VARCHAR) > 2 OR length(abs(prep_no)::VARCHAR) > 9
        OR length(greatest(abs(quantity_pre), abs(quantity_fix))::VARCHAR) > 10
    ) IS NOT TRUE
    ORDER BY updated_ts DESC, brand NULLS LAST, owner, grade
)
SELECT * FROM ${merged_rows:depot, activity, prep_year, prep_no, vas_code}
