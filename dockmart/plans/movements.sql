-- Each movement once, with its day and time.
SELECT DISTINCT *, ${split_date:moved_} AS day, ${split_time:moved_} AS moved_at FROM stock_movements
