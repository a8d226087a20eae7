WITH judged AS (
    SELECT *, bool_and(deleted_ts IS NOT NULL) OVER same AS emptied, max(deleted_ts) OVER same AS deleted_at
    FROM prep_lines
    WINDOW same AS (PARTITION BY depot, activity, prep_year, prep_no, sku)
)
SELECT depot, activity, prep_year, prep_no, sku, count(*) AS lines,
       ${total:ordered_qty} AS ordered_qty, ${total:picked_qty} AS picked_qty,
       if(emptied, '1', '0') AS is_deleted, deleted_at
FROM judged
WHERE emptied OR deleted_ts IS NULL
GROUP BY ALL
