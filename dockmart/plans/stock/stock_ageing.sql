WITH units AS (
    SELECT *, DATE '2025-09-08' - ${split_date:created_} AS age
    FROM stock_units WHERE stock_type = '200' AND line_no = 0
)
SELECT depot, activity, owner, category,
       CASE WHEN age BETWEEN 0 AND 30 THEN '0-30'
            WHEN age BETWEEN 31 AND 90 THEN '31-90'
            WHEN age BETWEEN 91 AND 180 THEN '91-180'
            WHEN age > 180 THEN '181+'
            ELSE 'UNKNOWN' END AS age_band,
       count(*) AS units, ${total:qty} AS pieces,
       coalesce(sum(qty * volume::DECIMAL(38, 3)), 0)::DECIMAL(38, 3) AS litres,
       max(age::INTEGER) FILTER (age >= 0) AS oldest_days
FROM units LEFT JOIN item_master USING (activity, sku)
GROUP BY ALL
