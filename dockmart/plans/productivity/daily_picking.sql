WITH picks AS (
    SELECT ${split_date:pick_} AS day, pick_type, workshop, sku, pick_support, family, picked_qty AS qty,
           CASE WHEN workshop IN ('300', '000') THEN 1 WHEN workshop = '400' THEN 2
                WHEN workshop IN ('100', '105') THEN 3 END AS area
    FROM ${main_site:prep_lines} LEFT JOIN item_master USING (activity, sku)
    WHERE pick_done = '1' AND pick_void = '0' AND pick_type IN ('002', '003', '004')
)
SELECT day,
       ${total:if(pick_type = '004' AND workshop IN ('100', '105'), qty, 0)} AS pick_sorter,
       ${total:if(pick_type = '004' AND workshop IN ('300', '305') AND family = 'CAPO_A', qty, 0)} AS picking_goh,
       ${total:if(pick_type = '004' AND workshop IN ('300', '305') AND family <> 'CAPO_A', qty, 0)} AS pick_manual,
       ${total:if(pick_type = '003' AND workshop = '100', qty, 0)} AS sorter_packed,
       ${total:if(pick_type = '003' AND workshop = '400' AND family = 'CAPO_S', qty, 0)} AS pack_400_s,
       ${total:if(pick_type = '003' AND workshop = '400' AND family = 'CAPO_V', qty, 0)} AS pack_400_v,
       count(DISTINCT (area, sku, pick_support))
           FILTER (pick_type = '002' AND area IS NOT NULL AND pick_support IS NOT NULL) AS whole_supports
FROM picks
WHERE day IS NOT NULL
GROUP BY day
