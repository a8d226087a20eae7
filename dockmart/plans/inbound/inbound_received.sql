SELECT inbound_ref, asn, support, sku, quality,
       ${total:qty} AS received_qty,
       max(${split_time:validated_}) FILTER (validated_flag IS DISTINCT FROM '0') AS received_at,
       max(${split_time:planned_}) AS appointment_at,
       max(list_max([e.put_away_ts FOR e IN interface IF e.support = support])) AS put_away_at,
       min(gate_in) AS gate_in, min(bay_in) AS bay_in, min(bay_out) AS bay_out, min(gate_out) AS gate_out,
       min(dock) AS dock, min(plate) AS plate,
       greatest(max(movement_change), max(change_ts), TIMESTAMP '1900-01-01 00:00:01') AS last_change
FROM ${received_movements}
LEFT JOIN ${yard_timeline} USING (appointment)
GROUP BY inbound_ref, asn, support, sku, quality
