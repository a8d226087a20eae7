WITH announced AS (
    SELECT struct_pack(inbound_ref, asn, support, sku) AS place, ${total:qty} AS qty
    FROM ${main_site:expected_inbound} GROUP BY place
), received AS (
    SELECT struct_pack(inbound_ref, asn, support, sku) AS place, ${total:qty} AS qty
    FROM ${received_movements} GROUP BY place
), positions AS (
    SELECT unnest(place), coalesce(a.qty, 0) AS forecast, coalesce(r.qty, 0) AS actual, a.qty IS NULL AS unannounced
    FROM announced a FULL JOIN received r USING (place)
)
SELECT inbound_ref, asn,
       count(*) AS positions,
       count(*) FILTER (forecast = actual) AS matched_positions,
       ${total:forecast} AS forecast_qty,
       ${total:actual} AS actual_qty,
       ${total:greatest(forecast - actual, 0)} AS short_qty,
       ${total:greatest(actual - forecast, 0)} AS over_qty,
       ${total:if(unannounced, actual, 0)} AS unannounced_qty
FROM positions
GROUP BY inbound_ref, asn
