SELECT prep_year, prep_no, load_code, ${split_date:load_} AS load_date, carrier,
       (SELECT min(label) FROM code_lists WHERE list_name = 'CARRIER' AND code = carrier) AS carrier_name,
       gate_in, bay_in, gate_out
FROM ${main_site:prep_headers}
LEFT JOIN ${yard_timeline} USING (appointment)
