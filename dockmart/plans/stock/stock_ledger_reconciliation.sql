WITH journal AS (
    SELECT stock_id, ${total:if(sign = '+', qty, -qty)} AS net, count(*) AS entries
    FROM ${movements} WHERE stock_id IS NOT NULL GROUP BY stock_id
)
SELECT stock_id,
       coalesce(net, 0) AS journal_qty,
       coalesce(if(stock_type = '900', 0, qty), 0) AS stock_qty,
       stock_qty - journal_qty AS difference,
       coalesce(entries, 0) AS movements,
       CASE WHEN depot IS NULL THEN 'NO_UNIT' WHEN entries IS NULL THEN 'NO_MOVEMENT' ELSE 'QUANTITY' END AS finding
FROM journal FULL JOIN stock_units USING (stock_id)
WHERE stock_qty <> journal_qty
