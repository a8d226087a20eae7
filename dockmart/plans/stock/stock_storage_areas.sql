SELECT storage_area, building_physical, count(*) AS units, ${total:qty} AS pieces,
       count(DISTINCT location_id) AS locations, count(DISTINCT support) AS supports, count(DISTINCT sku) AS skus
FROM ${located_units}
WHERE location_id IS NOT NULL
GROUP BY ALL
