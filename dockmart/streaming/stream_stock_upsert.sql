SELECT DISTINCT ON (sku, location, quality, owner)
       sku, location, quality, owner, stock_id, support, qty, block_code, change_ts
FROM ${located_units}
WHERE sku || location || quality || owner IS NOT NULL AND change_ts IS NOT NULL
ORDER BY change_ts DESC, stock_id DESC
