-- The exact counts that the sketches estimate.
WITH periods AS (
    SELECT *, unnest(['DAY', 'WEEK', 'ALL']) AS level,
           unnest([day, date_trunc('week', day)::DATE, NULL]) AS period_start
    FROM ${movements}
    WHERE day IS NOT NULL
)
SELECT level, depot, activity, period_start, count(DISTINCT support) AS supports, count(DISTINCT sku) AS skus
FROM periods
GROUP BY ALL
