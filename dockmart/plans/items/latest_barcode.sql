SELECT sku, activity, barcode, ${split_time:updated_} AS updated_at
FROM item_barcodes
WHERE id_type = 'EAN13' AND barcode <> '3617132449729'
QUALIFY row_number() OVER (
    PARTITION BY sku
    ORDER BY created_yy DESC NULLS LAST, created_mm DESC NULLS LAST, created_dd DESC NULLS LAST,
             created_hms DESC NULLS LAST, barcode DESC, activity, updated_at DESC NULLS LAST
) = 1
