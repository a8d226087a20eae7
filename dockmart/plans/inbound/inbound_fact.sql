WITH announced AS (
    SELECT struct_pack(inbound_ref, asn, support, sku) AS place, sum(qty) AS forecast, max(change_ts) AS changed
    FROM ${main_site:expected_inbound}
    GROUP BY place
), received AS (
    SELECT struct_pack(inbound_ref, asn, support, sku) AS place, sum(received_qty) AS actual,
           max(COLUMNS(* EXCLUDE (inbound_ref, asn, support, sku, received_qty)))
    FROM ${inbound_received}
    GROUP BY place
), positions AS (
    SELECT unnest(place), * FROM announced FULL JOIN received USING (place)
)
SELECT inbound_ref, asn, support, sku,
       md5('B-001-100/' || array_to_string(
           [coalesce(part, 'NA') FOR part IN [sku, quality, support, inbound_ref]], '-'
       )) AS fact_key,
       quality, coalesce(forecast, 0)::BIGINT AS forecast_qty, coalesce(actual, 0)::BIGINT AS actual_qty,
       ean, model, colour, size_code, category, subcategory, plate, dock,
       gate_in, bay_in, bay_out, gate_out, received_at, put_away_at, appointment_at,
       'B' AS building, '0' AS is_deleted,
       greatest(changed, last_change, TIMESTAMP '1900-01-01 00:00:01') AS updated_ts
FROM positions
LEFT JOIN (SELECT * FROM ${items_with_ean} WHERE activity = '100') USING (sku)
