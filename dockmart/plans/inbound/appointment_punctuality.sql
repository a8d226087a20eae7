WITH slots AS (
    SELECT depot, activity, appointment, min(${split_time:planned_}) AS slot
    FROM receipts
    WHERE appointment IS NOT NULL
    GROUP BY ALL
), trucks AS (
    SELECT depot, activity, slot, (epoch_us(gate_in) - epoch_us(slot)) / 6e7 AS delay
    FROM slots LEFT JOIN ${yard_timeline} USING (appointment)
    WHERE slot IS NOT NULL
)
SELECT depot, activity, slot::DATE AS day, count(*) AS appointments,
       count(*) FILTER (delay < -30) AS early,
       count(*) FILTER (delay BETWEEN -30 AND 30) AS on_time,
       count(*) FILTER (delay > 30) AS late,
       count(*) - count(delay) AS not_seen,
       avg(delay) FILTER (delay > 30) AS mean_delay_minutes
FROM trucks
GROUP BY ALL
