WITH stays AS (
    SELECT gate_in, gate_out FROM ${yard_timeline} WHERE gate_out > gate_in
), clock AS (
    SELECT unnest(generate_series(date_trunc('hour', min(gate_in)), max(gate_out), INTERVAL 1 HOUR)) AS hour_start
    FROM stays
), present AS (
    -- The count can peak only at the start of an hour or at an arrival.
    SELECT instant, count(gate_in) AS trucks
    FROM (SELECT hour_start AS instant FROM clock UNION SELECT gate_in FROM stays)
    LEFT JOIN stays ON gate_in <= instant AND instant < gate_out
    GROUP BY instant
)
SELECT hour_start,
       (SELECT count(*) FROM stays WHERE date_trunc('hour', gate_in) = hour_start) AS arrivals,
       (SELECT count(*) FROM stays WHERE date_trunc('hour', gate_out) = hour_start) AS departures,
       (SELECT trucks FROM present WHERE instant = hour_start) AS trucks_at_start,
       (SELECT max(trucks) FROM present WHERE date_trunc('hour', instant) = hour_start) AS peak_trucks
FROM clock
