WITH shipped AS (
    SELECT ${split_date:created_} AS day, line_no, parcel, qty
    FROM stock_units WHERE stock_type = '900' AND parcel <> ' '
)
SELECT day, count(DISTINCT parcel) AS shipped_parcels,
       count(DISTINCT (depot, activity, prep_year, prep_no)) AS shipped_preps, ${total:qty} AS shipped_pieces
FROM shipped
JOIN prep_lines USING (line_no)
JOIN prep_headers USING (depot, activity, prep_year, prep_no)
WHERE day IS NOT NULL AND order_ref IS NOT NULL
GROUP BY day
