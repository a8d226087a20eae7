SELECT *
FROM ${stored_items}
LEFT JOIN (SELECT sku, activity, max(barcode) AS ean FROM ${latest_barcode_ties} GROUP BY ALL) USING (sku, activity)
