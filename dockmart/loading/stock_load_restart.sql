SELECT * FROM ${stock_load}
