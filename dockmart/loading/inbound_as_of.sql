WITH expected_inbound AS (FROM expected_inbound WHERE landed_ts < '$1'),
     receipts AS (FROM receipts WHERE landed_ts < '$1'),
     stock_movements AS (FROM stock_movements WHERE landed_ts < '$1')
SELECT * FROM ${inbound_fact}
