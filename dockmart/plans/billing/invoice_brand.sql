-- An item's brand as invoices name it.
coalesce(MAP {'12': 'GG', '13': 'BV', '18': 'BAL', '14': 'YSL', '15': 'AMQ'}[brand_code], brand_code)
