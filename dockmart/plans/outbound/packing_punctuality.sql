WITH preps AS (
    SELECT coalesce(${if_set:mother.latest_pack_ts}, ${if_set:child.latest_pack_ts}) AS deadline,
           coalesce(mother.channel, child.channel) AS channel,
           CASE WHEN child.packed_flag = 1 THEN ${if_set:child.packed_ts} END AS packed
    FROM ${shipped_preps}
    WHERE ${cancelled} IS NOT TRUE
)
SELECT deadline::DATE AS due_date, channel, count(*) AS preps,
       count(*) FILTER (packed <= deadline) AS on_time,
       count(*) FILTER (packed > deadline) AS late,
       count(*) - count(packed) AS unpacked,
       avg(epoch_us(packed) - epoch_us(deadline)) FILTER (packed > deadline) / 6e7 AS mean_delay_minutes
FROM preps
WHERE deadline IS NOT NULL
GROUP BY ALL
