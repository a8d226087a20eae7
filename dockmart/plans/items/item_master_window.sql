SELECT * FROM ${item_master_fact} WHERE ${in_month:updated_ts}
