SELECT *, false AS backfilled FROM ${billing_as_of:2025-08-21 12:00:00}
WHERE (activity_date BETWEEN '2025-08-11' AND '2025-08-24') IS NOT TRUE
UNION ALL
SELECT *, true FROM ${vas_billing_fact}
WHERE activity_date BETWEEN '2025-08-11' AND '2025-08-24'
