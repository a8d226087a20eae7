WITH visits AS (
    SELECT *,
           CASE WHEN bay_in IS NULL OR bay_out IS NULL OR gate_out IS NULL THEN 'incomplete'
                WHEN bay_in < gate_in OR bay_out < bay_in OR gate_out < bay_out THEN 'disordered'
                ELSE 'sound' END AS kind
    FROM ${yard_timeline}
    WHERE gate_in IS NOT NULL
)
SELECT gate_in::DATE AS day, dock,
       count(*) AS visits,
       count(*) FILTER (kind = 'incomplete') AS incomplete,
       count(*) FILTER (kind = 'disordered') AS disordered,
       avg(epoch_us(bay_in) - epoch_us(gate_in)) FILTER (kind = 'sound') / 6e7 AS mean_wait_minutes,
       avg(epoch_us(bay_out) - epoch_us(bay_in)) FILTER (kind = 'sound') / 6e7 AS mean_bay_minutes,
       avg(epoch_us(gate_out) - epoch_us(gate_in)) FILTER (kind = 'sound') / 6e7 AS mean_stay_minutes
FROM visits
GROUP BY ALL
