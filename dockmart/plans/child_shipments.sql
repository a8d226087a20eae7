SELECT * FROM shipments
WHERE shipment_id IN (
    SELECT max(shipment_id) FROM shipments WHERE prep_year <> 0 GROUP BY depot, activity, prep_year, prep_no
)
