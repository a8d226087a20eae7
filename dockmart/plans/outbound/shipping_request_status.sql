WITH requests AS (
    SELECT if(request_id[9] = '_', request_id[10:15], request_id[1:6]) AS code,
           if(request_id[9] = '_', request_id[1:8], request_id[7:14]) AS digits,
           change_ts AS requested
    FROM ${main_site:shipments}
    WHERE digits SIMILAR TO '[0-9]{8}'
)
SELECT prep_year, prep_no, CASE WHEN count(code) > 0 THEN 'DONE' END AS shipping_request,
       count(code) AS requests, max(requested) AS last_request
FROM ${main_site:prep_headers}
LEFT JOIN requests ON code = load_code AND digits = printf('%02d%02d%02d%02d', load_cc, load_yy, load_mm, load_dd)
GROUP BY prep_year, prep_no
