WITH loaded AS (
    SELECT struct_pack(depot, activity, prep_year, prep_no, vas_code, activity_date) AS service,
           ${total:quantity_pre} AS loaded_pre, ${total:quantity_fix} AS loaded_fix
    FROM ${vas_billing_load} GROUP BY service
), rebuilt AS (
    SELECT struct_pack(depot, activity, prep_year, prep_no, vas_code, activity_date) AS service,
           ${total:quantity_pre} AS rebuilt_pre, ${total:quantity_fix} AS rebuilt_fix
    FROM ${vas_billing_fact} GROUP BY service
)
SELECT unnest(service),
       CASE WHEN loaded_pre IS NULL THEN 'MISSING' WHEN rebuilt_pre IS NULL THEN 'LEFT_OVER'
            ELSE 'QUANTITY' END AS finding,
       loaded_pre, loaded_fix, rebuilt_pre, rebuilt_fix
FROM loaded FULL JOIN rebuilt USING (service)
WHERE loaded_pre IS DISTINCT FROM rebuilt_pre OR loaded_fix IS DISTINCT FROM rebuilt_fix
