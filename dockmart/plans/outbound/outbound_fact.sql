WITH services AS ${outbound_vas_summary}, messages AS (FROM shipments)
SELECT * FROM ${outbound_rows}
