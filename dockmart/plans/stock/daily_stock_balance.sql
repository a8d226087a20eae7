WITH flows AS (
    SELECT depot, activity, sku, day,
           ${total:if(sign = '+', qty, 0)} AS qty_in, ${total:if(sign = '+', 0, qty)} AS qty_out
    FROM ${movements}
    WHERE sku IS NOT NULL AND qty IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(qty_in - qty_out) OVER history)::BIGINT AS closing_qty, lead(day) OVER history AS next_day
FROM flows
WINDOW history AS (PARTITION BY depot, activity, sku ORDER BY day)
