WITH taken AS ${taken_rows:stock_as_of}, winners AS ${stock_winners}
SELECT * FROM ${merged_rows:sku, location, quality, owner, if(sku || location || quality || owner IS NULL, run, 0)}
