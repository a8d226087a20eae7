SELECT stock_id, support, sku, quality, owner, location, qty,
       created_yy || '/' || created_mm || '/' || created_dd AS inbound_date,
       ${printed_number:u.receipt} AS receipt_id,
       inbound_ref, asn, if(line_no = 0, 'NO', 'YES') AS reserved, ean, aisle, location_type,
       'B' AS building, building_physical, storage_area, visibility, invoiced_flag,
       sku_type, model, colour, size_code, category, subcategory, description, brand_code, weight, weight_uom, volume,
       entry.storage_family AS storage_family, entry.prep_family AS prep_family, u.change_ts AS updated_ts
FROM ${located_units} u
JOIN ${stock_visibility} USING (stock_id)
JOIN ${items_with_ean} USING (activity, sku)
LEFT JOIN receipts USING (depot, activity, receipt_year, receipt_no)
WHERE support IS NOT NULL AND location_id IS NOT NULL
