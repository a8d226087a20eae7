WITH expected_inbound AS (
    SELECT * FROM expected_inbound WHERE ${in_month:change_ts}
), stock_movements AS (
    SELECT m.*
    FROM stock_movements m
    JOIN receipts r USING (depot, activity, receipt_year, receipt_no)
    WHERE ${in_month:m.change_ts} OR ${in_month:r.change_ts}
)
SELECT * FROM ${inbound_fact} WHERE ${in_month:updated_ts}
