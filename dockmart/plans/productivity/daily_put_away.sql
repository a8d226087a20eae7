WITH carried AS (
    SELECT *, CASE WHEN move_type = '010' AND depot = '001' THEN zone || lane END AS origin,
           (SELECT sum(u.qty) FROM stock_units u
            WHERE u.support = m.support AND u.quality <> 'STD' AND u.stock_type IS DISTINCT FROM '900') AS garments
    FROM ${movements} m
    WHERE move_type IN ('010', '020') AND day IS NOT NULL
)
SELECT day,
       ${total:if(origin = 'RECVGOH', garments, 0)} AS put_away_goh,
       count(DISTINCT (origin, support))
           FILTER (support IS NOT NULL AND origin IN ('LANE001', 'LANE003', 'RECVA', 'QC  IN')) AS cartons_a,
       count(DISTINCT (origin, support))
           FILTER (support IS NOT NULL AND origin IN ('RECVMUL', 'RECVRET', 'RECVHV')) AS cartons_c,
       count(DISTINCT support) FILTER (zone = 'MZN' AND done_flag = '1' AND to_aisle[2] = 'C') AS mezzanine_boxes
FROM carried
GROUP BY day
