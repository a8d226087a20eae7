WITH services AS ${outbound_vas_summary}, messages AS (FROM shipments WHERE ${in_month:change_ts})
SELECT *
FROM (
    WITH prep_headers AS (FROM prep_headers WHERE ${in_month:change_ts}),
         prep_lines AS (FROM prep_lines WHERE ${in_month:change_ts}),
         stock_units AS (FROM stock_units WHERE ${in_month:change_ts})
    SELECT * FROM ${outbound_rows}
)
