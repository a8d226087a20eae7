WITH texts AS (
    SELECT depot, principal, order_ref, country, erp_carrier, channel, route, delivery_block, external_id,
           invoice_code, request_id
    FROM shipments
), cells AS (
    SELECT *, true AS present FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(*) FILTER (present AND cell IS NULL) AS null_rows,
       count(*) FILTER (cell SIMILAR TO ' *') AS blank_rows,
       count(DISTINCT cell) AS distinct_values,
       max(length(cell))::INTEGER AS max_length,
       count(*) FILTER (cell SIMILAR TO '[0-9]+') AS numeric_rows,
       count(*) FILTER (cell SIMILAR TO '0[0-9]+') AS leading_zero_rows
FROM (DESCRIBE texts) LEFT JOIN cells USING (column_name)
GROUP BY column_name
