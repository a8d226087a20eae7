WITH ordered AS (
    SELECT depot, activity, prep_year, prep_no, order_ref, vas_code, ${total:launched_qty} AS launched_qty
    FROM ${vas_service_lines}
    GROUP BY ALL
), billed AS (
    SELECT depot, activity, billing_year AS prep_year, billing_no AS prep_no, order_ref, vas_code,
           quantity_fix, [f.prep_year, f.prep_no] AS picker
    FROM ${vas_billing_fact} f
    JOIN ${prep_billing_mother} USING (depot, activity, prep_year, prep_no)
), compared AS (
    SELECT ordered.*, ${total:quantity_fix} AS billed_qty, count(DISTINCT picker) AS billed_preps
    FROM ordered LEFT JOIN billed USING (depot, activity, prep_year, prep_no, order_ref, vas_code)
    GROUP BY ALL
)
SELECT *, launched_qty - billed_qty AS unbilled_qty FROM compared WHERE launched_qty > billed_qty
