WITH units AS (
    SELECT u.*, list_min([e.sent_ts FOR e IN r.interface]) AS notified_at,
           if(parcel <> ' ' AND line_no IN (
               SELECT line_no FROM prep_lines JOIN ${child_shipments} USING (depot, activity, prep_year, prep_no)
               WHERE invoice_code IS NOT NULL
           ), 1, 0) AS invoiced_flag
    FROM ${located_units} u
    LEFT JOIN receipts r USING (depot, activity, receipt_year, receipt_no)
)
SELECT stock_id, notified_at, invoiced_flag,
       CASE WHEN coalesce(notified_at, reported_ts) IS NULL OR invoiced_flag = 1 THEN 'NOT_VISIBLE'
            WHEN left(sku, 1) <> '8' OR owner NOT SIMILAR TO '(AM|BA|BV|GU|SL)[GFM]' THEN 'NOT_VISIBLE'
            WHEN quality NOT IN (
                '1ST', 'QIN', 'TBR', 'PLO', 'EQI', 'RPL', 'ERP', '2ND', 'SPL', 'E2P', 'PPL',
                'EPL', 'E1P', 'FRE', 'FPL', 'SHO', 'OVE', 'DAM', 'DPL', 'EDP', 'FRC', 'BCN'
            ) THEN 'NOT_VISIBLE'
            ELSE if(block_code IN ('PTW', 'RMQ'), 'VISIBLE_BLOCKED', 'VISIBLE') END AS visibility
FROM units
