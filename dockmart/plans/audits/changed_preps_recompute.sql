WITH changes AS (
    SELECT depot, activity, prep_year, prep_no, change_ts FROM prep_headers
    UNION ALL SELECT depot, activity, prep_year, prep_no, change_ts FROM prep_lines
    UNION ALL SELECT depot, activity, prep_year, prep_no, change_ts FROM shipments WHERE prep_year <> 0
), touched AS (
    SELECT DISTINCT * EXCLUDE (change_ts) FROM changes WHERE change_ts::DATE BETWEEN '2025-08-25' AND '2025-08-27'
), all_lines AS (
    SELECT *, change_ts::DATE BETWEEN '2025-08-25' AND '2025-08-27' AS changed FROM prep_lines
)
SELECT depot, activity, prep_year, prep_no, count(line_no) AS lines,
       ${total:ordered_qty} AS ordered_qty, ${total:l.picked_qty} AS picked_qty,
       count(*) FILTER (changed) AS window_lines, ${total:if(changed, l.picked_qty, 0)} AS window_picked_qty,
       window_lines < lines AS partial
FROM touched LEFT JOIN all_lines l USING (depot, activity, prep_year, prep_no)
GROUP BY depot, activity, prep_year, prep_no
