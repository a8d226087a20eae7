WITH pieces AS (
    SELECT depot, activity, sku, qty AS free, 0 AS picked FROM stock_units WHERE stock_type = '200' AND line_no = 0
    UNION ALL
    SELECT depot, activity, sku, 0, picked_qty FROM prep_lines
    WHERE picked_qty > 0 AND ${split_date:pick_} BETWEEN '2025-08-11' AND '2025-09-07'
)
SELECT depot, activity, sku, ${total:free} AS free_pieces, ${total:picked} AS picked_pieces,
       CASE WHEN picked_pieces > 0 THEN greatest(free_pieces, 0) / (picked_pieces / 28) END AS days_of_cover
FROM pieces
WHERE sku IS NOT NULL
GROUP BY depot, activity, sku
