WITH changed_lines AS (
    SELECT l.*
    FROM prep_lines l
    LEFT JOIN ${child_shipments} s USING (depot, activity, prep_year, prep_no)
    WHERE ${in_month:l.change_ts} OR ${in_month:s.change_ts}
), changed_positions AS (
    SELECT * FROM ${order_positions} WHERE ${in_month:change_ts}
)
SELECT *
FROM (
    WITH prep_lines AS (FROM changed_lines), order_lines AS (FROM changed_positions)
    SELECT * FROM ${vas_billing_fact}
)
WHERE ${in_month:updated_ts}
