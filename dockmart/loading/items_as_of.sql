WITH item_master AS (FROM item_master WHERE landed_ts < '$1'),
     item_barcodes AS (FROM item_barcodes WHERE landed_ts < '$1')
SELECT fact_key, * EXCLUDE (fact_key) FROM ${item_master_fact}
