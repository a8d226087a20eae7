SELECT day, sku, family, ${total:if(sign = '+', qty, -qty)} AS net_qty
FROM ${movements}
ANTI JOIN (SELECT unnest(cancelled_parcels) AS parcel FROM ${main_site:prep_headers}) USING (parcel)
LEFT JOIN item_master USING (activity, sku)
WHERE depot = '001' AND activity = '100' AND move_type IN ('330', '340') AND stock_type = '200'
  AND program = 'HLLG65' AND parcel = support AND day IS NOT NULL
GROUP BY day, sku, family
HAVING net_qty <> 0
