-- Items with their storage entry.
SELECT *, [e FOR e IN "storage" IF e.variant = '03'][1] AS entry FROM item_master
