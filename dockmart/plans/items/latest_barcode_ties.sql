WITH newest AS (
    SELECT DISTINCT sku, activity, barcode
    FROM item_barcodes
    WHERE id_type = 'EAN13'
    QUALIFY rank() OVER (
        PARTITION BY sku
        ORDER BY created_yy DESC NULLS LAST, created_mm DESC NULLS LAST, created_dd DESC NULLS LAST,
                 created_hms DESC NULLS LAST
    ) = 1
)
SELECT *, count(*) OVER (PARTITION BY sku) AS tied FROM newest
