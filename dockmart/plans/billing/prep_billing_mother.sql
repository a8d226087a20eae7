WITH counted AS (
    SELECT *, mother_year IS NOT NULL AND mother_no IS NOT NULL AS is_child,
           (SELECT count(*) FROM prep_headers c
            WHERE c.depot = h.depot AND c.activity = h.activity
              AND c.mother_year = h.prep_year AND c.mother_no = h.prep_no) AS children
    FROM prep_headers h
), billed AS (
    SELECT depot, activity, prep_year, prep_no,
           CASE WHEN is_child THEN 'CHILD' WHEN children > 0 THEN 'MOTHER' ELSE 'UNSPLIT' END AS prep_type,
           children,
           CASE WHEN is_child THEN mother_year WHEN children > 0 THEN prep_year END AS billing_year,
           CASE WHEN is_child THEN mother_no WHEN children > 0 THEN prep_no END AS billing_no
    FROM counted
)
SELECT *, ${printed_number:prep} AS preparation_child, coalesce(${printed_number:billing}, ' ') AS preparation_mother
FROM billed
