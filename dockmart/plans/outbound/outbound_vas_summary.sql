WITH services AS (
    SELECT h.prep_year, h.prep_no, vas_code, vas_cluster
    FROM ${main_site:prep_headers} h
    JOIN ${prep_billing_mother} b USING (depot, activity, prep_year, prep_no)
    JOIN prep_lines l USING (depot, activity, prep_year, prep_no)
    JOIN ${vas_service_lines} v
      ON v.depot = h.depot AND v.activity = h.activity AND v.prep_year = b.billing_year AND v.prep_no = b.billing_no
     AND v.order_ref = h.order_ref AND v.sku = l.sku
    WHERE picked_qty > 0
)
SELECT prep_year, prep_no, if(count(s.vas_code) > 0, '1', '0') AS vas_flag, count(DISTINCT s.vas_code) AS vas_codes,
       min(s.vas_code) AS vas_code, first(s.vas_cluster ORDER BY s.vas_code) AS vas_cluster
FROM ${main_site:prep_headers}
LEFT JOIN services s USING (prep_year, prep_no)
GROUP BY prep_year, prep_no
