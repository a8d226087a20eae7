SELECT level, depot, activity, date_trunc('month', activity_date)::DATE AS month,
       CASE WHEN level <> 'MONTH' THEN brand END AS brand,
       CASE WHEN level = 'CLUSTER' THEN vas_cluster END AS vas_cluster,
       count(DISTINCT (prep_year, prep_no)) AS preps,
       ${total:quantity_pre} AS picked_pieces,
       ${total:quantity_fix} AS billed_pieces
FROM (SELECT *, unnest(['CLUSTER', 'BRAND', 'MONTH']) AS level FROM ${vas_billing_fact})
WHERE activity_date IS NOT NULL
GROUP BY ALL
