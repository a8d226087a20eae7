WITH picked AS (
    SELECT depot, activity, sku, count(*) AS picks, ${total:picked_qty} AS pieces
    FROM prep_lines WHERE sku IS NOT NULL AND picked_qty > 0 GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS pick_rank, sum(picks) OVER ranking - picks AS ahead,
           sum(picks) OVER (PARTITION BY depot, activity) AS site_picks
    FROM picked
    WINDOW ranking AS (PARTITION BY depot, activity ORDER BY picks DESC, sku)
)
SELECT depot, activity, sku, picks, pieces, pick_rank,
       CASE WHEN 100 * ahead < 80 * site_picks THEN 'A'
            WHEN 100 * ahead < 95 * site_picks THEN 'B'
            ELSE 'C' END AS pick_class,
       (ahead + picks) / site_picks AS cumulative_share,
       (SELECT ${total:qty} FROM stock_units u
        WHERE u.depot = r.depot AND u.activity = r.activity AND u.sku = r.sku AND stock_type = '200' AND line_no = 0
       ) AS free_pieces
FROM ranked r
