-- The outbound fact. The including statement defines services, and the shipments read as messages.
SELECT prep_year, prep_no,
       md5('B' || order_year || order_no || activity || depot || order_ref || prep_year || prep_no) AS fact_key,
       ${printed_number:prep} AS preparation_number, 'B' AS building,
       customer, flow, ${flow_description} AS flow_description,
       owner, quality, category, wave_code, packaging_flag,
       quantities.* EXCLUDE (prep_year, prep_no),
       attributes.* EXCLUDE (prep_year, prep_no),
       dates.* EXCLUDE (prep_year, prep_no),
       packed_at, shipped_at, invoiced_at, cancel_at, sent AS transmitted_at,
       h.load_code, load_date, h.carrier, carrier_name, appointment, plate, gate_in, bay_in, gate_out,
       shipping_request, vas_flag, vas_code, vas_cluster, texts.comments, '0' AS is_deleted,
       greatest(change_ts, last_change, mother.change_ts, child.change_ts, shipped_change, sent,
                TIMESTAMP '1900-01-01 00:00:01') AS updated_ts
FROM (SELECT *, ${transmitted_at:messages} AS sent FROM ${shipped_preps} h) h
JOIN ${prep_line_rollup} USING (prep_year, prep_no)
JOIN ${outbound_quantities} quantities USING (prep_year, prep_no)
JOIN ${shipment_attributes} attributes USING (prep_year, prep_no)
JOIN ${shipment_plan_dates} dates USING (prep_year, prep_no)
JOIN ${shipment_milestones} USING (prep_year, prep_no)
JOIN ${load_transport} USING (prep_year, prep_no)
JOIN (WITH shipments AS (FROM messages) FROM ${shipping_request_status}) USING (prep_year, prep_no)
JOIN services USING (prep_year, prep_no)
JOIN ${prep_comments} texts USING (prep_year, prep_no)
LEFT JOIN (SELECT appointment, plate FROM ${yard_timeline}) USING (appointment)
LEFT JOIN (
    SELECT prep_year, prep_no, max(u.change_ts) AS shipped_change
    FROM ${main_site:prep_lines} JOIN stock_units u USING (line_no)
    WHERE stock_type = '900'
    GROUP BY ALL
) USING (prep_year, prep_no)
