-- Whether an outbound row is within the limits of the loads, but for those of the given column.
len([o FOR o IN ${outbound_offences} IF o.column_name NOT IN ('customs_area', '$1')]) = 0
AND coalesce(length(plate), 0) <= 20
AND greatest(abs(quantity_ordered), abs(quantity_picked), abs(quantity_packed), abs(quantity_dms),
             parcels_loaded, abs(pieces_loaded), cartons) < 10000000000
