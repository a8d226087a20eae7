WITH billing_preps AS ${prep_billing_mother}
SELECT depot, activity, prep_year, prep_no, vas_code, ${invoice_brand} AS brand, owner, grade, '1.0' AS version,
       sum(picked)::BIGINT AS quantity_pre, sum(billable)::BIGINT AS quantity_fix,
       activity_date, preparation_child, preparation_mother, order_ref, vas_cluster, max(changed) AS updated_ts
FROM ${serviced_picks}
LEFT JOIN item_master USING (activity, sku)
GROUP BY ALL
