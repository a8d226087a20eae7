WITH stock_units AS (FROM stock_units WHERE landed_ts < '$1')
SELECT * FROM ${stock_fact}
