-- The picks of billable preps paired with their services. The including statement defines billing_preps.
WITH picks AS (
    SELECT depot, activity, prep_year, prep_no, sku, owner, quality,
           sum(picked_qty) AS picked, max(change_ts) AS pick_change
    FROM prep_lines
    WHERE picked_qty > 0
    GROUP BY ALL
)
SELECT p.depot, p.activity, p.prep_year, p.prep_no, p.sku, h.order_ref, preparation_child, preparation_mother,
       coalesce(owner, ' ') AS owner, coalesce(quality, ' ') AS grade, vas_code, vas_cluster, picked,
       CASE WHEN launched_qty > picked THEN picked ELSE launched_qty END AS billable,
       packed_ts, ${if_set:packed_ts}::DATE AS activity_date,
       greatest(pick_change, last_change, s.change_ts, TIMESTAMP '1900-01-01 00:00:01') AS changed
FROM picks p
JOIN prep_headers h USING (depot, activity, prep_year, prep_no)
JOIN billing_preps b USING (depot, activity, prep_year, prep_no)
JOIN ${child_shipments} s USING (depot, activity, prep_year, prep_no)
JOIN ${vas_service_lines} v
  ON v.depot = p.depot AND v.activity = p.activity AND v.prep_year = b.billing_year AND v.prep_no = b.billing_no
 AND v.order_ref = h.order_ref AND v.sku = p.sku
WHERE ${cancelled} IS FALSE AND packed_flag = 1 AND hallmark_flag <> 1
