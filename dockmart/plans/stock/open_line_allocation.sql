WITH demand AS (
    SELECT l.*, coalesce(${if_set:mother.latest_pack_ts}, ${if_set:child.latest_pack_ts}) AS deadline,
           sum(ordered_qty) OVER (
               PARTITION BY depot, activity, sku, owner, quality ORDER BY deadline NULLS LAST, line_no
           ) AS wanted
    FROM prep_lines l JOIN ${preps_with_shipments} USING (depot, activity, prep_year, prep_no)
    WHERE pick_done = '0' AND ordered_qty > 0 AND ${cancelled} IS NOT TRUE AND exit_flag IS DISTINCT FROM '1'
), supply AS (
    SELECT stock_id, depot, activity, sku, owner, quality, qty,
           sum(qty) OVER (
               PARTITION BY depot, activity, sku, owner, quality ORDER BY ${split_date:created_} NULLS LAST, stock_id
           ) AS offered
    FROM stock_units
    WHERE stock_type = '200' AND line_no = 0 AND qty > 0 AND coalesce(block_code, ' ') = ' '
), served AS (
    SELECT line_no, stock_id, least(wanted, offered) - greatest(wanted - ordered_qty, offered - qty) AS pieces
    FROM demand JOIN supply USING (depot, activity, sku, owner, quality)
    WHERE pieces > 0
), shares AS (
    SELECT *, 'ALLOCATED' AS status FROM served
    UNION ALL
    SELECT line_no, NULL, ordered_qty - ${total:pieces}, 'SHORT'
    FROM demand LEFT JOIN served USING (line_no)
    GROUP BY line_no, ordered_qty
)
SELECT line_no, stock_id, depot, activity, prep_year, prep_no, sku, deadline, status, pieces::BIGINT AS pieces
FROM shares JOIN demand USING (line_no)
WHERE pieces > 0
