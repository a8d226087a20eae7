-- Launched order lines, with the rows of one position and set of slots merged.
SELECT depot, activity, prep_year, prep_no, order_ref, order_pos, sku, COLUMNS('^vas[0-9]+'),
       sum(qty)::BIGINT AS qty, count(*) AS source_rows, max(change_ts) AS change_ts,
       min(launch_status) AS launch_status
FROM (SELECT * FROM order_lines WHERE launch_status <> ' ')
GROUP BY ALL
