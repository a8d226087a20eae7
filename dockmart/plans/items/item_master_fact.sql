SELECT sku, activity, upper(md5('B-' || sku)) AS fact_key,
       sku_type, model, colour, size_code, category, subcategory, description, brand_code,
       weight, weight_uom, height, width, depth, volume, fragile_flag,
       barcode AS ean,
       height::DOUBLE * width::DOUBLE * depth::DOUBLE / 1000 AS calculated_volume,
       CASE WHEN scanned_flag = '1' THEN 'Cubiscan'
            WHEN volume = 0 THEN 'Not Measured'
            ELSE 'Manual' END AS measurement_mode,
       entry.storage_family AS storage_family,
       '0' AS is_deleted,
       greatest(updated_ts, ${split_time:info_}, ${split_time:entry.}, updated_at, TIMESTAMP '1900-01-01') AS updated_ts
FROM ${stored_items}
LEFT JOIN ${latest_barcode} USING (sku, activity)
