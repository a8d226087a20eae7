-- Walks down from the roots and from the preps with a missing mother. What neither reaches is in a loop.
WITH RECURSIVE links AS (
    SELECT depot, activity, prep_year, prep_no, mother_year, mother_no,
           mother_year IS NULL OR mother_no IS NULL OR (mother_year = prep_year AND mother_no = prep_no) AS is_root
    FROM prep_headers
), descent AS (
    SELECT depot, activity, prep_year, prep_no, is_root AS rooted, prep_year AS top_year, prep_no AS top_no, 0 AS steps
    FROM links l
    WHERE is_root OR NOT EXISTS (
        SELECT 1 FROM links m
        WHERE m.depot = l.depot AND m.activity = l.activity AND m.prep_year = l.mother_year AND m.prep_no = l.mother_no
    )
    UNION ALL
    SELECT l.depot, l.activity, l.prep_year, l.prep_no, rooted, top_year, top_no, steps + 1
    FROM descent d
    JOIN links l ON l.depot = d.depot AND l.activity = d.activity
                AND l.mother_year = d.prep_year AND l.mother_no = d.prep_no AND NOT l.is_root
)
SELECT depot, activity, prep_year, prep_no,
       CASE WHEN rooted THEN 'ROOTED' WHEN NOT rooted THEN 'BROKEN' ELSE 'LOOP' END AS status,
       CASE WHEN rooted THEN top_year END AS root_year,
       CASE WHEN rooted THEN top_no END AS root_no,
       CASE WHEN rooted THEN steps END AS depth,
       CASE WHEN rooted THEN count(*) OVER (PARTITION BY depot, activity, top_year, top_no) END AS family_size
FROM links LEFT JOIN descent USING (depot, activity, prep_year, prep_no)
