-- Headers with their mother, child and governing shipments as structs.
SELECT h.*, m AS mother, c AS child, c.shipment_id IS NOT NULL AS has_child, if(has_child, c, m) AS governing
FROM prep_headers h
LEFT JOIN ${child_shipments} c
       ON c.depot = h.depot AND c.activity = h.activity AND c.prep_year = h.prep_year AND c.prep_no = h.prep_no
LEFT JOIN ${mother_shipments} m
       ON m.depot = h.depot AND m.activity = h.activity AND m.principal = h.principal AND m.order_ref = h.order_ref
