WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY sku, location, quality, owner ORDER BY updated_ts DESC NULLS LAST, stock_id DESC
    ) = 1 AS newest
    FROM ${stock_fact}
)
SELECT sku, location, quality, owner, count(*) AS units, count(DISTINCT support) AS supports,
       ${total:qty} AS pieces,
       ${total:if(visibility = 'VISIBLE', qty, 0)} AS visible_pieces,
       ${total:if(visibility = 'VISIBLE' AND reserved = 'NO', qty, 0)} AS free_pieces,
       ${total:if(newest, 0, qty)} AS hidden_pieces,
       max(stock_id) FILTER (newest) AS newest_stock_id,
       max(updated_ts) FILTER (newest) AS updated_ts
FROM ranked
GROUP BY sku, location, quality, owner
