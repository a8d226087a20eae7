SELECT * FROM ${stock_fact} WHERE ${in_month:updated_ts}
