WITH leads AS (
    SELECT date_trunc('week', gate_in)::DATE AS week, category, actual_qty,
           (epoch_us(put_away_at) - epoch_us(gate_in)) // 1000000 AS lead_time
    FROM ${inbound_fact}
    WHERE put_away_at >= gate_in
)
SELECT week, category, count(*) AS positions, ${total:actual_qty} AS pieces, avg(lead_time) AS mean_seconds,
       list_sort(list(lead_time))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(lead_time))[(9 * count(*) + 9) // 10] AS p90_seconds,
       max(lead_time) AS max_seconds
FROM leads
GROUP BY week, category
