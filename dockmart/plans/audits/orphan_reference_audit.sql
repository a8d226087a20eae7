WITH orphans(link, depot, activity, missing_key, landed_ts) AS (
    SELECT 'line_header', depot, activity, prep_year || '/' || prep_no, landed_ts
    FROM prep_lines ANTI JOIN prep_headers USING (depot, activity, prep_year, prep_no)
    UNION ALL
    SELECT 'line_item', depot, activity, sku, landed_ts FROM prep_lines ANTI JOIN item_master USING (activity, sku)
    UNION ALL
    SELECT 'unit_item', depot, activity, sku, landed_ts FROM stock_units ANTI JOIN item_master USING (activity, sku)
    UNION ALL
    SELECT 'movement_receipt', depot, activity, receipt_year || '/' || receipt_no, landed_ts
    FROM ${movements} ANTI JOIN receipts USING (depot, activity, receipt_year, receipt_no)
    WHERE move_type = '100'
    UNION ALL
    SELECT 'header_mother', c.depot, c.activity, c.mother_year || '/' || c.mother_no, c.landed_ts
    FROM prep_headers c
    ANTI JOIN prep_headers m
           ON m.depot = c.depot AND m.activity = c.activity AND m.prep_year = c.mother_year AND m.prep_no = c.mother_no
)
SELECT link, depot, activity, missing_key, count(*) AS orphan_rows, min(landed_ts) AS first_landed
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
