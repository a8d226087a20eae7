-- Each receiving movement of a validated main-site receipt once, with that receipt.
SELECT support, sku, quality, qty, m.change_ts AS movement_change, r.*
FROM ${movements} m
JOIN ${main_site:receipts} r USING (depot, activity, receipt_year, receipt_no)
WHERE move_type = '100' AND validated_cc <> 0
