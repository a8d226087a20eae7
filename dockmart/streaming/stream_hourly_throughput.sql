SELECT date_trunc('hour', moved_at) AS hour_start, depot, activity, move_type,
       count(*) AS movements, ${total:if(sign = '+', qty, -qty)} AS net_qty
FROM ${movements}
WHERE moved_at IS NOT NULL
GROUP BY ALL
