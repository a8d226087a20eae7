(WITH taken AS ${taken_rows:billing_as_of}, winners AS ${billing_winners} FROM ${run_report:vas_billing_load})
UNION ALL
(WITH taken AS ${taken_rows:outbound_as_of}, winners AS ${outbound_winners} FROM ${run_report:outbound_load})
UNION ALL
(WITH taken AS ${taken_rows:stock_as_of}, winners AS ${stock_winners} FROM ${run_report:stock_load})
UNION ALL
(WITH taken AS ${taken_rows:items_as_of}, winners AS ${item_winners} FROM ${run_report:item_master_load})
