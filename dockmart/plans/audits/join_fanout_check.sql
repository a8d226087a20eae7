WITH matched(lookup, matches) AS (
    SELECT 'child_shipment', (
        SELECT count(*) FROM shipments s
        WHERE s.prep_year <> 0 AND s.depot = h.depot AND s.activity = h.activity
          AND s.prep_year = h.prep_year AND s.prep_no = h.prep_no
    ) FROM prep_headers h
    UNION ALL
    SELECT 'mother_shipment', (
        SELECT count(*) FROM shipments s
        WHERE s.prep_year = 0 AND s.depot = h.depot AND s.activity = h.activity
          AND s.principal = h.principal AND s.order_ref = h.order_ref
    ) FROM prep_headers h
    UNION ALL
    SELECT 'carrier', (SELECT count(*) FROM code_lists WHERE list_name = 'CARRIER' AND code = carrier) FROM prep_headers
    UNION ALL
    SELECT 'item_by_sku', (SELECT count(*) FROM item_master i WHERE i.sku = u.sku) FROM stock_units u
    UNION ALL
    SELECT 'receipt_interface', coalesce(len([e FOR e IN interface IF e.support = support]), 0)
    FROM stock_movements LEFT JOIN receipts USING (depot, activity, receipt_year, receipt_no)
    WHERE move_type = '100'
)
SELECT lookup, count(matches) AS left_rows, count(*) FILTER (matches = 0) AS unmatched_rows,
       count(*) FILTER (matches > 1) AS multiplied_rows, ${total:greatest(matches - 1, 0)} AS extra_rows,
       coalesce(max(matches), 0) AS max_matches
FROM (SELECT unnest(['child_shipment', 'mother_shipment', 'carrier', 'item_by_sku', 'receipt_interface']) AS lookup)
LEFT JOIN matched USING (lookup)
GROUP BY lookup
