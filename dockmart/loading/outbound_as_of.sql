WITH prep_headers AS (FROM prep_headers WHERE landed_ts < '$1'),
     prep_lines AS (FROM prep_lines WHERE landed_ts < '$1'),
     shipments AS (FROM shipments WHERE landed_ts < '$1'),
     stock_units AS (FROM stock_units WHERE landed_ts < '$1')
SELECT * FROM ${outbound_fact}
