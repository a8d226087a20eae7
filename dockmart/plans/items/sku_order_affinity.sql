WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY depot, activity, sku) AS baskets,
           count(DISTINCT (prep_year, prep_no)) OVER (PARTITION BY depot, activity) AS all_baskets
    FROM (SELECT DISTINCT depot, activity, prep_year, prep_no, sku FROM prep_lines WHERE ordered_qty > 0)
    WHERE sku IS NOT NULL
), pairs AS (
    SELECT depot, activity, a.sku AS sku_a, b.sku AS sku_b, count(*) AS together,
           a.baskets AS baskets_a, b.baskets AS baskets_b, a.all_baskets
    FROM members a JOIN members b USING (depot, activity, prep_year, prep_no)
    WHERE a.sku < b.sku
    GROUP BY ALL
)
SELECT * EXCLUDE (all_baskets), together / baskets_a AS confidence_a, together / baskets_b AS confidence_b,
       together * all_baskets / (baskets_a * baskets_b) AS lift
FROM pairs
WHERE together >= 2
