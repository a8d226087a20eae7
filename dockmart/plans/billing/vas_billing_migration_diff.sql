WITH old_side AS (
    SELECT struct_pack(
               activity_date, preparation_child, preparation_mother, order_ref, vas_cluster, brand, owner, grade
           ) AS grain,
           ${total:quantity_pre} AS old_pre, ${total:quantity_fix} AS old_fix
    FROM ${vas_billing_legacy}
    GROUP BY grain
), new_side AS (
    SELECT struct_pack(
               activity_date, preparation_child, preparation_mother, order_ref, vas_cluster, brand, owner, grade
           ) AS grain,
           ${total:quantity_pre} AS new_pre, ${total:quantity_fix} AS new_fix
    FROM ${vas_billing_fact}
    WHERE activity_date >= DATE '2025-07-31'
    GROUP BY grain
)
SELECT unnest(grain),
       CASE WHEN new_pre IS NULL THEN 'OLD_ONLY' WHEN old_pre IS NULL THEN 'NEW_ONLY' ELSE 'QUANTITY' END AS finding,
       old_pre, old_fix, new_pre, new_fix
FROM old_side FULL JOIN new_side USING (grain)
WHERE old_pre IS DISTINCT FROM new_pre OR old_fix IS DISTINCT FROM new_fix
