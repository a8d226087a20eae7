WITH packing AS (
    SELECT day, sum(net_qty) FILTER (family = 'CAPO_A') AS hanging, sum(net_qty) FILTER (family <> 'CAPO_A') AS flat
    FROM ${daily_packing} GROUP BY day
), figures AS (
    SELECT *
    FROM (SELECT unnest(range(DATE '2025-01-01', DATE '2025-09-08', INTERVAL 1 DAY))::DATE AS day)
    LEFT JOIN ${daily_receiving} USING (day)
    LEFT JOIN ${daily_put_away} USING (day)
    LEFT JOIN ${daily_picking} USING (day)
    LEFT JOIN packing USING (day)
    LEFT JOIN ${daily_shipping} USING (day)
)
SELECT day, unloading_goh, put_away_goh, flat_cartons, cartons_a + whole_supports AS put_away_and_picking,
       samples_units, '' AS samples_outbound, picking_goh, pick_manual, pick_sorter,
       sorter_packed + pack_400_s AS sorter, mezzanine_boxes + cartons_c AS mezzanine,
       flat + pack_400_v AS packing_manual, hanging AS packing_goh, shipped_parcels, pack_400_s, pack_400_v
FROM (SELECT day, coalesce(COLUMNS(* EXCLUDE (day)), 0)::BIGINT FROM figures)
