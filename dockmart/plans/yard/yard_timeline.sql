SELECT appointment,
       min(arrival_ts) FILTER (state = 20) AS gate_in,
       max(plate) FILTER (state = 20) AS plate,
       min(event_ts) FILTER (state = 60 AND status = 3 AND code IS NOT NULL) AS bay_in,
       min(label) FILTER (state = 60 AND status = 3) AS dock,
       min(event_ts) FILTER (state = 60 AND status = 11 AND code IS NOT NULL) AS bay_out,
       min(departure_ts) FILTER (state = 99) AS gate_out
FROM yard_history y
LEFT JOIN code_lists c ON c.list_name = 'DOCK' AND c.code = y.dock
WHERE yard_site = '1' AND yard_depot = '4' AND appointment IS NOT NULL
GROUP BY appointment
