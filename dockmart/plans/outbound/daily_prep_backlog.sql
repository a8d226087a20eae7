WITH preps AS (
    SELECT total_qty, ${if_set:child.created_ts}::DATE AS opens,
           CASE WHEN child.packed_flag = 1 THEN ${if_set:child.packed_ts}::DATE END AS packed,
           if(packed < opens, opens, packed) AS closes
    FROM ${shipped_preps}
    WHERE ${cancelled} IS NOT TRUE
), states AS (
    SELECT *, opens IS NOT NULL AND (closes <= day) IS NOT TRUE AS waiting
    FROM (SELECT unnest(generate_series(DATE '2025-07-14', DATE '2025-09-07', INTERVAL 1 DAY))::DATE AS day)
    LEFT JOIN preps ON opens <= day
)
SELECT day, count(*) FILTER (opens = day) AS opened, count(*) FILTER (closes = day) AS closed,
       count(*) FILTER (waiting) AS open_preps, ${total:if(waiting, total_qty, 0)} AS open_pieces,
       count(*) FILTER (waiting AND day - opens > 3) AS aged_preps
FROM states
GROUP BY day
