WITH RECURSIVE codes AS (
    SELECT DISTINCT sku, trim(barcode, ' ') AS barcode
    FROM item_barcodes
    WHERE id_type = 'EAN13' AND trim(barcode, ' ') NOT IN ('', '3617132449729')
), reached(sku, origin) AS (
    SELECT sku, sku FROM codes
    UNION
    SELECT other.sku, reached.origin
    FROM reached
    JOIN codes own ON own.sku = reached.sku
    JOIN codes other ON other.barcode = own.barcode AND other.sku > reached.origin
), members AS (
    SELECT sku, min(origin) AS group_sku FROM reached GROUP BY sku
), sizes AS (
    SELECT group_sku, count(DISTINCT sku) AS group_skus, count(DISTINCT barcode) AS group_barcodes
    FROM members JOIN codes USING (sku)
    GROUP BY group_sku
)
SELECT * FROM members JOIN sizes USING (group_sku)
