WITH billing AS (
    SELECT [depot, activity, prep_year::VARCHAR, prep_no::VARCHAR, vas_code] AS service, activity_date
    FROM ${vas_billing_fact}
), keyed(key_name, parts) AS (
    SELECT 'billing_day', list_append(service, activity_date::VARCHAR) FROM billing
    UNION ALL SELECT 'billing_code', service FROM billing
    UNION ALL SELECT 'stock', [sku, location, quality, owner] FROM ${stock_fact}
    UNION ALL SELECT 'inbound', [fact_key] FROM ${inbound_fact}
    UNION ALL SELECT 'outbound', [fact_key] FROM ${outbound_fact}
    UNION ALL SELECT 'item', [fact_key] FROM ${item_master_fact}
), sizes AS (
    SELECT key_name, list_count(parts) = len(parts) AS complete, count(*) AS size FROM keyed GROUP BY key_name, parts
)
SELECT key_name, ${total:size} AS fact_rows, ${total:if(complete, 0, size)} AS null_key_rows,
       count(*) FILTER (complete) AS distinct_keys, count(*) FILTER (complete AND size > 1) AS repeated_keys,
       ${total:if(complete, size - 1, 0)} AS surplus_rows, max(if(complete, size, 0)) AS largest_group
FROM (SELECT unnest(['billing_day', 'billing_code', 'stock', 'inbound', 'outbound', 'item']) AS key_name)
LEFT JOIN sizes USING (key_name)
GROUP BY key_name
