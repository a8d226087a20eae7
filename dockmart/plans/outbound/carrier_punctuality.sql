WITH preps AS (
    SELECT depot, activity, carrier, gate_out,
           (SELECT min(label) FROM code_lists WHERE list_name = 'CARRIER' AND code = carrier) AS carrier_name,
           coalesce(${if_set:mother.pickup_ts}, ${if_set:child.pickup_ts})::DATE AS pickup_date
    FROM ${preps_with_shipments} LEFT JOIN ${yard_timeline} USING (appointment)
)
SELECT depot, activity, date_trunc('week', pickup_date)::DATE AS week, carrier, carrier_name, count(*) AS preps,
       count(*) FILTER (gate_out::DATE <= pickup_date) AS on_time,
       count(*) FILTER (gate_out::DATE > pickup_date) AS late,
       count(*) - count(gate_out) AS not_collected,
       avg(gate_out::DATE - pickup_date) FILTER (gate_out::DATE > pickup_date) AS mean_days_late
FROM preps
WHERE pickup_date IS NOT NULL
GROUP BY ALL
