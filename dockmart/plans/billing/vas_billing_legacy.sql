WITH billing_preps AS ${prep_billing_mother},
pairs AS (
    WITH prep_headers AS (FROM prep_headers WHERE deleted_ts IS NULL),
         shipments AS (FROM shipments WHERE deleted_ts IS NULL),
         order_lines AS (FROM order_lines WHERE deleted_ts IS NULL AND launch_status <> ''),
         prep_lines AS (
             SELECT * REPLACE (nullif(owner, '') AS owner, nullif(quality, '') AS quality)
             FROM prep_lines WHERE deleted_ts IS NULL
         )
    SELECT * EXCLUDE (vas_cluster) FROM ${serviced_picks} WHERE packed_ts >= TIMESTAMP '2025-07-31'
), clusters AS (
    SELECT trim(code, ' ') AS vas_code,
           max(nullif(replace(regexp_replace(label, '^[^#]*#', ''), ')', ''), '')) AS vas_cluster
    FROM code_lists WHERE list_name = 'VAS' GROUP BY ALL
), brands AS (
    SELECT DISTINCT ON (sku) sku, ${invoice_brand} AS brand FROM item_master WHERE deleted_ts IS NULL ORDER BY activity
)
SELECT activity_date, preparation_child, preparation_mother, order_ref, vas_cluster, brand, owner, grade,
       '1.0' AS version, sum(picked)::BIGINT AS quantity_pre, sum(billable)::BIGINT AS quantity_fix
FROM pairs LEFT JOIN clusters USING (vas_code) LEFT JOIN brands USING (sku)
GROUP BY ALL
