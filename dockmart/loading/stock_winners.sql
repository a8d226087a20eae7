-- The best of the including statement's taken rows for each run and merge key, and all that lack a key.
SELECT DISTINCT ON (run, sku, location, quality, owner, if(sku || location || quality || owner IS NULL, stock_id, 0)) *
FROM taken
ORDER BY updated_ts DESC, stock_id DESC
