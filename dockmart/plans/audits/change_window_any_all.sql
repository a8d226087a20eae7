WITH pairs AS (
    SELECT l.depot, l.activity, prep_year, prep_no, parcel, qty, coalesce(u.change_ts, l.change_ts) AS changed,
           ${in_month:u.change_ts} AND ${in_month:l.change_ts} AS both_changed
    FROM stock_units u JOIN prep_lines l USING (line_no)
    WHERE parcel <> ' ' AND (${in_month:u.change_ts} OR ${in_month:l.change_ts})
)
SELECT depot, activity, prep_year, prep_no, ${total:qty} AS any_qty, ${total:if(both_changed, qty, 0)} AS all_qty,
       count(DISTINCT parcel) AS any_parcels, count(DISTINCT parcel) FILTER (both_changed) AS all_parcels,
       max(changed) AS last_change
FROM pairs
GROUP BY ALL
