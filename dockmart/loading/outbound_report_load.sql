WITH taken AS (SELECT * REPLACE (NULL::VARCHAR AS comments) FROM ${taken_rows:outbound_as_of}),
     winners AS ${outbound_winners}, stored AS ${merged_rows:fact_key}
SELECT reported.*, erp_order, erp_carrier, vas_flag,
       planned_packing_date::VARCHAR AS planned_packing_date, planned_packing_time,
       latest_packing_date::VARCHAR AS latest_packing_date, latest_packing_time,
       pickup_date::VARCHAR AS pickup_date,
       strftime(recalculated_pickup, '%Y-%m-%d %H:%M') AS recalculated_pickup,
       strftime(invoiced_at, '%Y-%m-%d %H:%M') AS invoiced_at,
       strftime(cancel_at, '%Y-%m-%d %H:%M') AS cancel_at,
       strftime(transmitted_at, '%Y-%m-%d %H:%M') AS transmitted_at,
       strftime(gate_out, '%Y-%m-%d %H:%M') AS gate_out,
       comments, first_run, last_run
FROM stored JOIN ${reported_rows:stored} reported ON pk_fact_outbound = fact_key
