WITH fact AS ${outbound_fact}
SELECT * FROM ${reported_rows:fact}
