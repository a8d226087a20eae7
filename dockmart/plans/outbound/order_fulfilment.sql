WITH lines AS (
    SELECT *, (SELECT sum(qty) FROM stock_units u WHERE u.line_no = l.line_no AND stock_type = '900') AS shipped
    FROM prep_lines l
), per_order AS (
    SELECT depot, activity, order_year, order_no,
           count(DISTINCT (prep_year, prep_no)) AS preps,
           count(DISTINCT (prep_year, prep_no)) FILTER (NOT live) AS cancelled_preps,
           ${total:if(live, lines.ordered_qty, 0)} AS ordered_qty,
           ${total:if(live, lines.picked_qty, 0)} AS picked_qty,
           ${total:if(live, shipped, 0)} AS shipped_qty
    FROM (SELECT *, ${cancelled} IS NOT TRUE AS live FROM prep_headers)
    LEFT JOIN lines USING (depot, activity, prep_year, prep_no)
    WHERE order_year IS NOT NULL AND order_no IS NOT NULL
    GROUP BY depot, activity, order_year, order_no
)
SELECT *, CASE WHEN ordered_qty > 0 THEN shipped_qty / ordered_qty END AS fill_rate,
       CASE WHEN preps = cancelled_preps THEN 'CANCELLED' WHEN shipped_qty <= 0 THEN 'OPEN'
            WHEN shipped_qty < ordered_qty THEN 'PARTIAL' ELSE 'COMPLETE' END AS status
FROM per_order
