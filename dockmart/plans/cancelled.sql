-- Whether a header's prep is cancelled; null if in doubt.
total_qty = 0 OR (total_qty > 0 AND closed_flag = '1')
