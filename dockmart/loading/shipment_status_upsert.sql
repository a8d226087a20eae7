WITH newest AS (
    SELECT DISTINCT ON (depot, activity, prep_year, prep_no, later) *, landed_ts >= '2025-08-21 12:00:00' AS later
    FROM shipments WHERE prep_year <> 0 ORDER BY shipment_id DESC
)
SELECT depot, activity, prep_year, prep_no,
       last(shipment_id ORDER BY later) AS shipment_id,
       last(packed_flag ORDER BY later) AS packed_flag,
       last(shipped_flag ORDER BY later) AS shipped_flag,
       last(invoice_code ORDER BY later) AS invoice_code,
       last(delivery_block ORDER BY later) AS delivery_block,
       last(change_ts ORDER BY later) AS change_ts,
       first(order_ref ORDER BY later) AS order_ref,
       first(country ORDER BY later) AS country,
       first(route ORDER BY later) AS route,
       CASE WHEN count(*) = 2 THEN 'UPDATED' WHEN bool_or(later) THEN 'INSERTED' ELSE 'KEPT' END AS action
FROM newest
GROUP BY depot, activity, prep_year, prep_no
