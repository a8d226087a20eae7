WITH prep_lines AS (FROM prep_lines WHERE landed_ts < '$1'),
     order_lines AS (FROM order_lines WHERE landed_ts < '$1'),
     shipments AS (FROM shipments WHERE landed_ts < '$1')
SELECT * FROM ${vas_billing_fact}
