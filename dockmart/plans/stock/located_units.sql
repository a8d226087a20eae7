-- The main site's units on hand, with their location, storage area and building.
SELECT *,
       aisle || loc2 || loc3 || loc4 || loc5 AS location,
       CASE WHEN left(aisle, 2) IN ('1S', '2S', '1T', '2T', '3T') THEN 'SHELVES'
            WHEN left(aisle, 2) = '0R' THEN 'RACKS'
            WHEN left(aisle, 2) IN ('0G', '1G', '2G', '3G') THEN 'GOH'
            WHEN location_id = 3874 THEN 'DMS_STATIC'
            WHEN location_id = 3875 THEN 'DMS_FLEX'
            WHEN right(aisle, 2) IN ('CD', 'CS') THEN 'CONSIGNMENT'
            WHEN left(aisle, 2) = '0D' THEN 'DANGEROUS'
            WHEN left(aisle, 2) IN ('0J', '1J', '2J', '3J') THEN 'JEWELRY'
            ELSE 'OTH' END AS storage_area,
       CASE location_id WHEN 3874 THEN 'B1' WHEN 3875 THEN 'B2' ELSE loc5 END AS building_physical
FROM ${main_site:stock_units}
WHERE stock_type = '200'
