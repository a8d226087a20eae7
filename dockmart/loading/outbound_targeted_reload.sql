WITH taken AS ${taken_rows:outbound_as_of}, whole AS ${outbound_fact}, reloaded AS (
    SELECT *, 4 AS run FROM whole WHERE brand = 'OLM'
    UNION ALL SELECT *, 5 FROM whole WHERE erp_order = '6000010004'
    UNION ALL SELECT *, 6 FROM whole
    WHERE preparation_number IN (SELECT preparation_number FROM taken WHERE NOT ${fits_outbound_load})
), winners AS (
    ${outbound_winners}
    UNION ALL (
        SELECT DISTINCT ON (run, fact_key) *
        FROM reloaded
        WHERE ${fits_outbound_load:erp_carrier} AND coalesce(length(erp_carrier), 0) <= 10
        ORDER BY updated_ts DESC, prep_year, prep_no
    )
)
SELECT fact_key, prep_year, prep_no, preparation_number, brand, erp_order, erp_carrier, customs_area, hallmark_flag,
       flow_description, owner, quality, wave_code, quantity_ordered, quantity_picked, quantity_packed, quantity_dms,
       parcels_loaded, pieces_loaded, cartons, cancelled_flag, planned_packing_date, latest_packing_date, pickup_date,
       packed_at, shipped_at, invoiced_at, cancel_at, transmitted_at, gate_out, shipping_request, vas_code,
       is_deleted, updated_ts, first_run, last_run
FROM ${merged_rows:fact_key}
