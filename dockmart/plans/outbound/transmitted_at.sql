-- When the given shipments last sent a message about the header h.
SELECT max(message.sent_ts)
FROM (SELECT depot, order_ref, unnest(transmissions) AS message FROM $1) s
WHERE s.depot = h.depot AND s.order_ref = h.order_ref
  AND message.prep_code = replace(${printed_number:h.prep}, '/', '')
