WITH services AS (
    SELECT depot, activity, prep_year, prep_no, order_ref, sku, vas_code,
           sum(qty)::BIGINT AS launched_qty, max(change_ts) AS last_change
    FROM ${slot_rows:order_lines}
    WHERE launch_status <> ' '
    GROUP BY ALL
)
SELECT * EXCLUDE (last_change),
       (SELECT max(replace(regexp_extract(label, '#([^#]*)', 1), ')', ''))
        FROM code_lists WHERE list_name = 'VAS' AND trim(code, ' ') = vas_code) AS vas_cluster,
       last_change
FROM services
