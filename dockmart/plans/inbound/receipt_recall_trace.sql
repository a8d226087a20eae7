WITH units AS (
    SELECT u.*, prep_year, prep_no,
           CASE WHEN stock_type = '900' THEN 'SHIPPED' WHEN prep_no IS NULL THEN 'STORED' ELSE 'RESERVED' END AS state
    FROM stock_units u
    LEFT JOIN prep_lines l ON l.depot = u.depot AND l.activity = u.activity AND l.line_no = nullif(u.line_no, 0)
), balances AS (
    SELECT depot, activity, receipt_year, receipt_no, sku, qty FROM ${movements} WHERE move_type = '100'
    UNION ALL SELECT depot, activity, receipt_year, receipt_no, sku, -qty FROM stock_units
), traces AS (
    SELECT depot, activity, receipt_year, receipt_no, sku, state, prep_year, prep_no, ${total:qty} AS pieces,
           max(${split_date:created_}) FILTER (state = 'SHIPPED') AS left_on
    FROM units
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT depot, activity, receipt_year, receipt_no, sku, 'UNTRACED' AS state, ${total:qty} AS pieces
    FROM balances
    GROUP BY ALL
    HAVING pieces <> 0
)
SELECT depot, activity, receipt_year, receipt_no, sku, state, prep_year, prep_no, inbound_ref, customer, order_ref,
       pieces, left_on
FROM traces
JOIN receipts USING (depot, activity, receipt_year, receipt_no)
LEFT JOIN prep_headers USING (depot, activity, prep_year, prep_no)
WHERE sku IS NOT NULL
