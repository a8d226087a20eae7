WITH judged AS (
    SELECT sku, activity, barcode, trim(barcode) AS digits,
           list_sum([try_cast(digits[place] AS INTEGER) * if(place % 2 = 0, 3, 1) FOR place IN range(1, 13)]) AS weight,
           CASE WHEN digits NOT SIMILAR TO '[0-9]+' THEN 'NOT_NUMERIC'
                WHEN length(digits) <> 13 THEN 'WRONG_LENGTH'
                WHEN digits[13] <> ((10 - weight % 10) % 10)::VARCHAR THEN 'WRONG_CHECK_DIGIT'
                WHEN digits <> barcode THEN 'PADDED' END AS fault
    FROM ${latest_barcode}
)
SELECT sku, activity, barcode, fault,
       (SELECT ${total:qty} FROM stock_units u WHERE u.sku = judged.sku AND stock_type = '200') AS pieces_on_hand
FROM judged
WHERE fault IS NOT NULL
