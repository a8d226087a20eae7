SELECT prep_year, prep_no,
       CASE WHEN governing.packed_flag <> 0 THEN ${if_set:governing.packed_ts} END AS packed_at,
       CASE WHEN governing.shipped_flag <> 0 THEN ${if_set:governing.shipped_ts} END AS shipped_at,
       ${if_set:governing.invoice_ts} AS invoiced_at,
       CASE WHEN has_child THEN packed_at
            WHEN mother.packed_flag <> 0 OR ${cancelled} IS NOT TRUE THEN ${if_set:mother.packed_ts} END AS cancel_at,
       ${transmitted_at:shipments} AS transmitted_at
FROM ${shipped_preps} h
