WITH parts(field, cc, yy, mm, dd, hms) AS (
    SELECT 'stock_movements.moved', moved_cc, moved_yy, moved_mm, moved_dd, moved_hms FROM stock_movements
    UNION ALL
    SELECT 'receipts.planned', planned_cc, planned_yy, planned_mm, planned_dd, planned_hms FROM receipts
    UNION ALL
    SELECT 'receipts.validated', validated_cc, validated_yy, validated_mm, validated_dd, validated_hms FROM receipts
    UNION ALL
    SELECT 'item_barcodes.created', created_cc, created_yy, created_mm, created_dd, created_hms FROM item_barcodes
    UNION ALL
    SELECT 'item_master.info', info_cc, info_yy, info_mm, info_dd, info_hms FROM item_master
)
SELECT field,
       CASE WHEN list_count([cc, yy, mm, dd, hms]) < 5 THEN 'NULL'
            WHEN [cc, yy, mm, dd] = [0, 0, 0, 0] THEN 'NONE'
            WHEN day IS NULL THEN 'BAD_DATE'
            WHEN moment IS NULL THEN 'BAD_TIME'
            ELSE 'VALID' END AS status,
       count(*) AS row_count, min(moment) AS earliest, max(moment) AS latest
FROM (SELECT *, ${split_date} AS day, ${split_time} AS moment FROM parts)
GROUP BY ALL
