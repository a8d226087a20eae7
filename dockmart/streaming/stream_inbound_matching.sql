WITH announced AS (
    SELECT support, sku, ${total:qty} AS forecast FROM ${main_site:expected_inbound} GROUP BY ALL
), received AS (
    SELECT support, sku, ${total:qty} AS actual FROM ${movements}
    WHERE depot = '001' AND activity = '100' AND move_type = '100' GROUP BY ALL
)
SELECT support, sku, coalesce(forecast, 0) AS forecast_qty, coalesce(actual, 0) AS actual_qty,
       CASE WHEN actual IS NULL THEN 'AWAITED' WHEN forecast IS NULL THEN 'UNANNOUNCED'
            WHEN forecast = actual THEN 'MATCHED' ELSE 'DIFFERENT' END AS status
FROM announced FULL JOIN received USING (support, sku)
WHERE support IS NOT NULL AND sku IS NOT NULL
