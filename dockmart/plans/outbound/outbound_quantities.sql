WITH ordered AS (
    SELECT prep_year, prep_no, sum(ordered_qty) AS known, sum(ordered_qty) FILTER (entry.prep_family = 'DMS') AS dms
    FROM ${main_site:prep_lines} JOIN ${stored_items} USING (activity, sku)
    GROUP BY ALL
), counted AS (
    -- The units that count for a prep: the shipped ones once it is gone, the packed ones before.
    SELECT prep_year, prep_no, parcel, qty, exit_flag = '1' OR loaded_flag = '1' AS loaded
    FROM ${main_site:prep_headers}
    JOIN prep_lines USING (depot, activity, prep_year, prep_no)
    JOIN stock_units USING (line_no)
    WHERE if(exit_flag = '1', stock_type = '900',
             stock_type IS DISTINCT FROM '900' AND location_id IS NOT NULL AND parcel <> ' ')
), units AS (
    SELECT prep_year, prep_no, sum(qty) AS pieces, count(DISTINCT parcel) AS parcels,
           sum(qty) FILTER (loaded) AS pieces_on_truck, count(DISTINCT parcel) FILTER (loaded) AS parcels_on_truck
    FROM counted GROUP BY ALL
)
SELECT prep_year, prep_no,
       if(exit_flag = '1' AND closed_flag = '1', 0, coalesce(known, 0))::BIGINT AS quantity_ordered,
       done_qty AS quantity_picked,
       if(exit_flag = '1', done_qty, coalesce(pieces, 0))::BIGINT AS quantity_packed,
       if(${cancelled}, 0, coalesce(dms, 0))::BIGINT AS quantity_dms,
       coalesce(parcels_on_truck, 0) AS parcels_loaded,
       coalesce(pieces_on_truck, 0)::BIGINT AS pieces_loaded,
       coalesce(parcels, 0) AS cartons,
       if(${cancelled}, '1', '0') AS cancelled_flag
FROM ${main_site:prep_headers}
LEFT JOIN ordered USING (prep_year, prep_no)
LEFT JOIN units USING (prep_year, prep_no)
