WITH preps AS (
    SELECT depot, activity, ${if_set:coalesce(mother.created_ts, child.created_ts)} AS integrated_at,
           coalesce(mother.channel, child.channel) AS channel,
           CASE WHEN governing.packed_flag <> 0 THEN ${if_set:governing.packed_ts} END AS packed_at,
           CASE WHEN governing.shipped_flag <> 0 THEN ${if_set:governing.shipped_ts} END AS shipped_at,
           ${if_set:governing.invoice_ts} AS invoiced_at
    FROM ${preps_with_shipments}
), legs AS (
    SELECT *, 'PACKING' AS leg, integrated_at AS starts, packed_at AS ends FROM preps
    UNION ALL SELECT *, 'SHIPPING', packed_at, shipped_at FROM preps
    UNION ALL SELECT *, 'INVOICING', packed_at, invoiced_at FROM preps
    UNION ALL SELECT *, 'OVERALL', integrated_at, shipped_at FROM preps
), sorted AS (
    SELECT depot, activity, date_trunc('week', integrated_at)::DATE AS week, channel, leg, count(*) AS preps,
           list_sort(list((epoch_us(ends) - epoch_us(starts)) // 60000000)) AS minutes
    FROM legs
    WHERE integrated_at IS NOT NULL AND ends >= starts
    GROUP BY ALL
)
SELECT depot, activity, week, channel, leg, preps, minutes[(preps + 1) // 2] AS median_minutes,
       minutes[(9 * preps + 9) // 10] AS p90_minutes, minutes[preps] AS max_minutes
FROM sorted
