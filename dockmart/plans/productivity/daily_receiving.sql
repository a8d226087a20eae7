WITH dated AS (
    SELECT * FROM ${movements} WHERE day IS NOT NULL
), nets AS (
    SELECT stock_id, day, ${total:if(sign = '+', qty, -qty)} AS worth
    FROM dated WHERE move_type = '100' OR (move_type = '220' AND reason = '250') GROUP BY ALL
), entries AS (
    SELECT DISTINCT day, quality, family, badge, support, sku, qty, stock_id, quality IN ('T49', 'ZAL') AS is_sample
    FROM dated JOIN item_master USING (activity, sku)
    WHERE move_type = '100' AND family IS NOT NULL
)
SELECT day,
       ${total:if(NOT is_sample AND family = 'CAPO_A', worth, 0)} AS unloading_goh,
       count(DISTINCT (quality, family, support))
           FILTER (NOT is_sample AND family <> 'CAPO_A' AND support IS NOT NULL) AS flat_cartons,
       ${total:if(is_sample, worth, 0)} AS samples_units
FROM entries JOIN nets USING (stock_id, day)
GROUP BY day
