SELECT appointment, gate_in, bay_in, bay_out, gate_out,
       CASE WHEN gate_out IS NOT NULL THEN 'GONE' WHEN bay_out IS NOT NULL THEN 'RELEASED'
            WHEN bay_in IS NOT NULL THEN 'AT_BAY' WHEN gate_in IS NOT NULL THEN 'IN_YARD'
            ELSE 'EXPECTED' END AS stage
FROM ${yard_timeline}
