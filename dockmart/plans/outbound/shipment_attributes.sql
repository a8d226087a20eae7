SELECT prep_year, prep_no,
       coalesce(mother.principal, child.principal) AS brand,
       coalesce(mother.order_ref, child.order_ref) AS erp_order,
       coalesce(mother.country, child.country) AS country,
       coalesce(mother.channel, child.channel) AS channel,
       coalesce(mother.route, child.route) AS route,
       coalesce(mother.priority, child.priority) AS priority,
       coalesce(mother.hallmark_flag, child.hallmark_flag) AS hallmark_flag,
       coalesce(child.delivery_block, mother.delivery_block) AS delivery_block,
       coalesce(child.urgent_flag, mother.urgent_flag) AS urgent_flag,
       governing.external_id AS external_id,
       governing.invoice_code AS invoice_code,
       mother.erp_carrier AS erp_carrier,
       if(coalesce(mother.eu_flag, child.eu_flag) = '1', 'CEE', 'EXTRA') AS customs_area
FROM ${shipped_preps}
