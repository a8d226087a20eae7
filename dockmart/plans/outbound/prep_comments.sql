WITH texts AS (
    SELECT prep_year, prep_no, count(c.body) AS bodies,
           coalesce(string_agg(c.body, ' | ' ORDER BY c.seq NULLS LAST, c.body), '') AS joined
    FROM (SELECT prep_year, prep_no, unnest(comments) AS c FROM ${main_site:prep_headers})
    GROUP BY prep_year, prep_no
)
SELECT prep_year, prep_no, joined AS comments, coalesce(bodies, 0) AS comment_lines
FROM ${main_site:prep_headers} LEFT JOIN texts USING (prep_year, prep_no)
