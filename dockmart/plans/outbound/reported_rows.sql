-- The given outbound rows that have a key, in the reporting table's layout.
SELECT fact_key AS pk_fact_outbound, integration_date::VARCHAR AS integration_date, integration_time, building,
       NULL::VARCHAR AS waving_date, customer AS customer_code, preparation_number,
       delivery_date::VARCHAR AS delivery_date, load_date::VARCHAR AS load_date, NULL::VARCHAR AS truck_departure,
       strftime(packed_at, '%Y-%m-%d %H:%M') AS packed_date,
       strftime(shipped_at, '%Y-%m-%d %H:%M') AS shipped_date,
       strftime(gate_in, '%Y-%m-%d %H:%M') AS truck_gate_arrival,
       strftime(bay_in, '%Y-%m-%d %H:%M') AS truck_bay_arrival,
       quantity_ordered, cartons, '00:00' AS pickup_time, packaging_flag::VARCHAR AS flag_packaging,
       NULL::VARCHAR AS creation_order_date, updated_ts AS updated_date
FROM $1
WHERE fact_key IS NOT NULL
