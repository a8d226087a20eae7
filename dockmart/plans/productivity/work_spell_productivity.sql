WITH marked AS (
    SELECT *, (moved_at <= lag(moved_at) OVER by_badge + INTERVAL 30 MINUTE) IS NOT TRUE AS begins
    FROM ${movements}
    WHERE badge IS NOT NULL AND moved_at IS NOT NULL
    WINDOW by_badge AS (PARTITION BY badge ORDER BY moved_at)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY badge ORDER BY moved_at) AS spell_no FROM marked
)
SELECT badge, spell_no, min(moved_at) AS started_at, max(moved_at) AS ended_at, count(*) AS movements,
       ${total:if(move_type = '100', qty, 0)} AS received_pieces,
       ${total:if(move_type = '300', qty, 0)} AS picked_pieces,
       ${total:if(move_type IN ('330', '340'), if(sign = '+', qty, -qty), 0)} AS packed_pieces,
       count(DISTINCT support) FILTER (move_type IN ('010', '020') AND done_flag = '1') AS supports_moved,
       count(*) * 3600 / nullif(epoch(max(moved_at) - min(moved_at)), 0) AS movements_per_hour
FROM numbered
GROUP BY badge, spell_no
