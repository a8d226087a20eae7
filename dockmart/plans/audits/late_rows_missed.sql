WITH landings AS (
    SELECT DISTINCT movement_id, change_ts, landed_ts, date_trunc('hour', landed_ts) AS landing_hour
    FROM stock_movements
), marked AS (
    SELECT movement_id, change_ts, landed_ts,
           (SELECT greatest(max(e.change_ts), TIMESTAMP '1900-01-01') FROM stock_movements e
            WHERE e.landed_ts < landing_hour) AS mark
    FROM landings
)
SELECT *, if(change_ts IS NULL, 'NO_CHANGE_TIME', 'LATE') AS cause,
       (epoch_us(mark) - epoch_us(change_ts) + 3599999999) // 3600000000 AS hours_needed
FROM marked
WHERE change_ts IS NULL OR change_ts < mark - INTERVAL 4 HOUR
