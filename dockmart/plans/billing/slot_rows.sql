-- One row per filled service slot of the given order lines.
SELECT *, right(slot_name, 2)::INTEGER AS slot, trim(left(slot_text, 7), ' ') AS vas_code
FROM $1 UNPIVOT (slot_text FOR slot_name IN (COLUMNS('^vas[0-9]+')))
WHERE trim(left(slot_text, 7), ' ') <> ''
