-- The list of an outbound row's offences against the declared limits.
[
    struct_pack(column_name := c[1], rule := 'LENGTH', value := c[2],
                max_length := c[3], actual_length := length(c[2])::INT)
    FOR c IN [
        ('delivery_block', delivery_block, 2), ('brand', brand, 3), ('country', country, 3),
        ('customs_area', customs_area, 3), ('urgent_flag', urgent_flag, 3), ('erp_carrier', erp_carrier, 4),
        ('carrier', carrier, 4), ('route', route, 6), ('erp_order', erp_order, 10), ('customer', customer, 10),
        ('channel', channel, 10), ('flow', flow, 10), ('load_code', load_code, 10), ('invoice_code', invoice_code, 10),
        ('external_id', external_id, 20), ('category', category, 20), ('carrier_name', carrier_name, 50),
        ('vas_cluster', vas_cluster, 50), ('comments', comments, 70)
    ]
    IF length(c[2]) > c[3]
]
|| if(fact_key IS NULL, [('fact_key', 'NULL', NULL, NULL, NULL)], [])
|| if(priority NOT BETWEEN -9 AND 9, [('priority', 'DIGITS', priority::VARCHAR, NULL, NULL)], [])
