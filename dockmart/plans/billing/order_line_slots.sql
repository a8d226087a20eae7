WITH positions AS ${order_positions}
SELECT depot, activity, prep_year, prep_no, order_ref, order_pos, sku,
       slot, vas_code, slot_text, qty, source_rows, change_ts AS last_change
FROM ${slot_rows:positions}
